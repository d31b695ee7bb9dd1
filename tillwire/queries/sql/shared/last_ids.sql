SELECT source_id, max(id) AS last_id FROM outbox GROUP BY source_id
