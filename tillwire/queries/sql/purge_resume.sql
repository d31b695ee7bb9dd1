-- with: planned, hydrated
SELECT h.* EXCLUDE (names_row, key1, key2, row_found, payload),
       h.row_found AND NOT EXISTS (
           SELECT 1 FROM planned p
           WHERE p.source_id = h.source_id AND p.table_name = h.table_name AND p.key1 = h.key1 AND p.key2 = h.key2
       ) AS row_found
FROM hydrated h ANTI JOIN planned USING (source_id, id)
