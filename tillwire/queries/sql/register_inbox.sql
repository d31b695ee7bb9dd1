-- with: marked_entries
SELECT * FROM inbox ANTI JOIN marked_entries USING (source_id, chid)
UNION ALL
SELECT source_id, id, chid, table_name, key_name, key_val, created_at, NULL, 0, 0, NULL, 'Data recieved.'
FROM marked_entries QUALIFY id = max(id) OVER (PARTITION BY source_id, chid)
