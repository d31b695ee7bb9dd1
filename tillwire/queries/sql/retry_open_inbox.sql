-- with: messages
WITH retried AS (
    SELECT source_id, chid, table_name, key_name, key_val, seq, reason
    FROM messages
    SEMI JOIN (FROM inbox WHERE coalesce(status, 0) <= 0) USING (source_id, chid, table_name, key_name, key_val)
    QUALIFY seq = max(seq) OVER (PARTITION BY source_id, chid, table_name, key_name, key_val)
)
SELECT source_id, id, chid,
       CASE WHEN seq IS NULL THEN status WHEN reason IS NULL THEN 1 ELSE -1 END AS status,
       attempts + (seq IS NOT NULL)::INT AS attempts,
       CASE WHEN seq IS NULL THEN updated_at ELSE TIMESTAMP '2024-04-01' END AS updated_at,
       CASE WHEN seq IS NULL THEN applied_at WHEN reason IS NULL THEN TIMESTAMP '2024-04-01' END AS applied_at,
       CASE WHEN seq IS NULL THEN msg ELSE coalesce(reason, 'Data applied.') END AS msg,
       seq AS message_seq
FROM inbox LEFT JOIN retried USING (source_id, chid, table_name, key_name, key_val)
