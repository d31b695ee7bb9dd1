-- with: cell_writes
WITH applied AS (
    SELECT * FROM cell_writes QUALIFY seq = max(seq) OVER (PARTITION BY source_id, product, column_name)
), newest AS (
    SELECT * FROM cell_writes WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id, product, column_name ORDER BY created_at DESC, seq DESC) = 1
)
SELECT source_id, product, column_name, a.chid AS applied_chid, a.value AS applied_value,
       n.chid AS newest_chid, n.value AS newest_value
FROM applied a JOIN newest n USING (source_id, product, column_name)
WHERE a.created_at < n.created_at AND a.value IS DISTINCT FROM n.value
