-- with: changes, cell_writes
WITH edits AS (
    SELECT *, new_image['ID'] AS product,
           unnest(list_distinct(list_concat(map_keys(old_image), map_keys(new_image)))) AS column_name
    FROM changes
    WHERE table_name = 'APP.PRODUCTS' AND op = 'U' AND NOT echo AND old_image IS NOT NULL AND new_image IS NOT NULL
)
SELECT source_id, e.seq, column_name, product, new_image[column_name] AS local_value, w.chid,
       w.value AS inbound_value, coalesce(w.created_at <= e.changed_at, false) AS concurrent
FROM edits e JOIN cell_writes w USING (source_id, product, column_name)
WHERE old_image[column_name] IS DISTINCT FROM new_image[column_name] AND w.replied_at >= e.changed_at
QUALIFY w.seq = min(w.seq) OVER (PARTITION BY source_id, e.seq, column_name)
