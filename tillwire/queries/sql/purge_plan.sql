-- with: planned
SELECT source_id, id, table_name, anchor_id,
       row_number() OVER (PARTITION BY source_id ORDER BY anchor_id, id DESC) AS delete_order
FROM planned
