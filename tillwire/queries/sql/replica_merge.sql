-- with: key_events
SELECT source_id, table_name, key1, key2, seq AS last_seq, event <> 'update' AS deleted, image
FROM key_events WHERE NOT echo
QUALIFY seq = max(seq) OVER (PARTITION BY source_id, table_name, key1, key2)
