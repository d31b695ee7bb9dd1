-- with: cell_writes
WITH patches AS (
    SELECT source_id, product AS id, map(list(column_name), list(value)) AS cells, max(seq) AS last_seq
    FROM (SELECT * FROM cell_writes QUALIFY seq = max(seq) OVER (PARTITION BY source_id, product, column_name))
    GROUP BY ALL
)
SELECT source_id, id,
       if(map_contains(cells, 'CODE'), cells['CODE'], code) AS code,
       if(map_contains(cells, 'TITLE'), cells['TITLE'], title) AS title,
       if(map_contains(cells, 'PRICESELL'), nullif(cells['PRICESELL'], '')::DECIMAL(12, 2), pricesell) AS pricesell,
       if(map_contains(cells, 'PACKSIZE'), nullif(cells['PACKSIZE'], '')::INT, packsize) AS packsize,
       if(map_contains(cells, 'ONSALE'), nullif(cells['ONSALE'], '')::BOOLEAN, onsale) AS onsale,
       CASE WHEN is_current IS NULL THEN 'inserted' WHEN last_seq IS NULL THEN 'kept' ELSE 'updated' END AS action,
       last_seq
FROM (SELECT * FROM products WHERE is_current) FULL JOIN patches USING (source_id, id)
