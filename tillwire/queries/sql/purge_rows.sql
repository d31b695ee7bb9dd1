-- with: planned, hydrated
SELECT h.source_id, h.table_name, h.key1, h.key2, count(p.id) AS planned_entries, min(p.id) AS first_entry_id,
       count(*) FILTER (h.status IS NULL OR h.status <= 0) AS pending_entries
FROM hydrated h LEFT JOIN planned p ON p.source_id = h.source_id AND p.id = h.id
WHERE h.row_found
GROUP BY h.source_id, h.table_name, h.key1, h.key2
HAVING count(p.id) > 0
