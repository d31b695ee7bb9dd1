-- with: polls, messages
SELECT source_id, seq, outcome, chid IS NOT NULL AS is_message, chid, table_name, key_name, key_val, created_at
FROM polls LEFT JOIN messages USING (source_id, seq)
