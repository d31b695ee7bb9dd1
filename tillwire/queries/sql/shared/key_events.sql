-- with: changes
-- What each sound change does to each key that it touches.
SELECT source_id, table_name, key1, key2, seq, changed_at, echo,
       CASE WHEN op = 'D' THEN 'delete' ELSE 'update' END AS event,
       CASE WHEN op <> 'D' THEN new_row END AS image, CASE WHEN op <> 'D' THEN new_image END AS members
FROM changes WHERE sound
UNION ALL
SELECT source_id, table_name, old_key1, old_key2, seq, changed_at, echo, 'rename', NULL, NULL
FROM changes WHERE renamed
