-- with: messages
-- The inbox entry that each message makes, after the attempt to apply it.
SELECT source_id, coalesce(last_id, 0) + row_number() OVER (PARTITION BY source_id ORDER BY seq) AS id,
       chid, table_name, key_name, key_val, created_at, TIMESTAMP '2024-04-01' AS updated_at,
       CASE WHEN reason IS NULL THEN 1 ELSE -1 END AS status, 1 AS attempts,
       CASE WHEN reason IS NULL THEN TIMESTAMP '2024-04-01' END AS applied_at,
       coalesce(reason, 'Data applied.') AS msg
FROM messages
LEFT JOIN (SELECT source_id, max(id) AS last_id FROM inbox GROUP BY source_id) USING (source_id)
