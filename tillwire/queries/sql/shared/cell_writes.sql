-- with: messages
-- One row per column that an accepted message sets.
SELECT source_id, seq, chid, created_at, replied_at, key_val AS product,
       unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS value
FROM messages
WHERE reason IS NULL
