WITH earlier AS (SELECT * EXCLUDE (is_current) FROM products WHERE NOT is_current),
     later AS (SELECT * EXCLUDE (is_current) FROM products WHERE is_current)
SELECT source_id, id, 'I' AS op, * EXCLUDE (source_id, id), []::TEXT[] AS changed_columns
FROM later ANTI JOIN earlier USING (source_id, id)
UNION ALL
SELECT source_id, id, 'D', * EXCLUDE (source_id, id), [] FROM earlier ANTI JOIN later USING (source_id, id)
UNION ALL
SELECT source_id, id, 'U', n.* EXCLUDE (source_id, id),
       list_filter([
           if(o.code IS DISTINCT FROM n.code, 'code', NULL),
           if(o.onsale IS DISTINCT FROM n.onsale, 'onsale', NULL),
           if(o.packsize IS DISTINCT FROM n.packsize, 'packsize', NULL),
           if(o.pricesell IS DISTINCT FROM n.pricesell, 'pricesell', NULL),
           if(o.title IS DISTINCT FROM n.title, 'title', NULL)
       ], lambda name: name IS NOT NULL)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) n JOIN earlier o USING (source_id, id)
