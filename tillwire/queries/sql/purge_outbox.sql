-- with: planned
SELECT * FROM outbox ANTI JOIN planned USING (source_id, id)
