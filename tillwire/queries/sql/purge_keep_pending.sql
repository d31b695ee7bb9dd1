-- with: planned, entries
WITH pending AS (
    SELECT source_id, table_name, key1, key2, min(id) AS pending_id
    FROM entries WHERE names_row AND (status IS NULL OR status <= 0) GROUP BY ALL
)
SELECT source_id, id, table_name, pending_id IS NOT NULL AS spared, pending_id
FROM planned LEFT JOIN pending USING (source_id, table_name, key1, key2)
