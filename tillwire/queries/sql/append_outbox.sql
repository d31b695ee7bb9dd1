-- with: new_entries
SELECT * FROM outbox UNION ALL SELECT * FROM new_entries
