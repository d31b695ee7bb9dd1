-- with: entries
WITH pending AS (SELECT * FROM entries WHERE coalesce(status, 0) <= 0)
SELECT e.source_id, e.id, e.table_name, e.status, e.attempts, count(s.id) > 0 AS parked, min(s.id) AS stuck_id
FROM pending e
LEFT JOIN pending s ON s.source_id = e.source_id AND s.table_name = e.table_name AND s.key1_val = e.key1_val
    AND s.attempts >= 10 AND (s.id = e.id OR s.id < e.id AND s.key2 = e.key2)
GROUP BY ALL
