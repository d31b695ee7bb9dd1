-- with: marked_entries
SELECT * FROM inbox ANTI JOIN marked_entries USING (source_id, chid)
UNION ALL
SELECT * FROM marked_entries QUALIFY id = max(id) OVER (PARTITION BY source_id, chid)
