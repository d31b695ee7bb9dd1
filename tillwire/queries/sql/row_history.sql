-- with: key_events
SELECT source_id, seq AS from_seq, table_name, key1, key2, count(*) FILTER (event = 'update') OVER life AS version,
       image, changed_at AS valid_from, lead(seq) OVER life AS to_seq, lead(changed_at) OVER life AS valid_to,
       lead(event) OVER life AS ended_by
FROM key_events
WINDOW life AS (PARTITION BY source_id, table_name, key1, key2 ORDER BY seq)
QUALIFY event = 'update'
