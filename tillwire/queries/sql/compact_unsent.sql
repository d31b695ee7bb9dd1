-- with: entries
SELECT source_id, table_name, key1, key2, count(*) AS entries, min(id) AS first_id, max(id) AS last_id,
       CASE WHEN arg_min(op, id) = 'I' AND arg_max(op, id) = 'D' THEN 'none'
            WHEN arg_max(op, id) = 'D' THEN 'D'
            WHEN arg_min(op, id) = 'I' THEN 'I'
            ELSE 'U' END AS net_op
FROM entries
WHERE status IS NULL AND op IN ('I', 'U', 'D') AND names_row
GROUP BY source_id, table_name, key1, key2
