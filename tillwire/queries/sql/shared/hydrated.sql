-- with: entries, current_rows
SELECT e.*, r.source_id IS NOT NULL AS row_found,
       CASE WHEN e.op = 'D' OR r.source_id IS NULL THEN [] ELSE r.payload END AS payload
FROM entries e LEFT JOIN current_rows r USING (source_id, table_name, key1, key2)
