WITH sold AS (
    SELECT l.*, r.datenew FROM ticketlines l JOIN receipts r ON r.source_id = l.source_id AND r.id = l.ticket
)
SELECT i.source_id, i.id, i.chid, i.key_val AS product, count(s.ticket) AS n_lines,
       count(DISTINCT s.ticket) AS n_tickets, coalesce(sum(s.units), 0)::DECIMAL(28, 3) AS units
FROM inbox i
LEFT JOIN sold s
  ON s.source_id = i.source_id AND s.product = i.key_val AND i.created_at <= s.datenew AND s.datenew < i.applied_at
WHERE table_name = 'APP.PRODUCTS' AND key_name = 'ID' AND status > 0
  AND created_at IS NOT NULL AND applied_at IS NOT NULL
GROUP BY i.source_id, i.id, i.chid, i.key_val
