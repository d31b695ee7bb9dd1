-- with: changes, entries, current_rows
SELECT source_id, seq, table_name, old_key1, old_key2, key1 AS new_key1, key2 AS new_key2,
       EXISTS (SELECT 1 FROM entries e WHERE e.source_id = c.source_id AND e.table_name = c.table_name
               AND e.key1 = c.old_key1 AND e.key2 = c.old_key2) AS old_key_logged,
       EXISTS (SELECT 1 FROM current_rows r WHERE r.source_id = c.source_id AND r.table_name = c.table_name
               AND r.key1 = c.old_key1 AND r.key2 = c.old_key2) AS old_key_exists
FROM changes c
WHERE renamed AND NOT echo
