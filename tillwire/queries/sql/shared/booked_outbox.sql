-- with: booked_entries
SELECT * FROM booked_entries
UNION ALL
SELECT * FROM outbox ANTI JOIN booked_entries USING (source_id, id)
