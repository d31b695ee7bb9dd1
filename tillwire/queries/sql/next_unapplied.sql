SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY id) AS position
FROM outbox WHERE status <= 0 QUALIFY position <= 500
