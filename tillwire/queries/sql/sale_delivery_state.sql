-- with: entries
WITH parts AS (
    SELECT source_id, key1 AS sale, status, applied_at FROM entries
    WHERE names_row AND table_name IN ('APP.RECEIPTS', 'APP.TICKETS', 'APP.TICKETLINES', 'APP.RECEIPTS_PURPOSES')
    UNION ALL
    SELECT e.source_id, p.receipt, status, applied_at
    FROM entries e JOIN payments p ON p.source_id = e.source_id AND p.id = e.key1
    WHERE table_name = 'APP.PAYMENTS'
), counted AS (
    SELECT r.source_id, r.id, count(sale) AS entries, count(sale) FILTER (status IS NULL) AS unsent,
           count(sale) FILTER (status <= 0) AS unapplied, count(sale) FILTER (status > 0) AS applied,
           max(applied_at) AS latest
    FROM receipts r LEFT JOIN parts p ON p.source_id = r.source_id AND p.sale = r.id
    GROUP BY r.source_id, r.id
)
SELECT * EXCLUDE (latest),
       CASE WHEN entries = 0 THEN 'unlogged' WHEN applied = entries THEN 'complete'
            WHEN applied > 0 THEN 'partial' ELSE 'pending' END AS state,
       if(state = 'complete', latest, NULL) AS completed_at
FROM counted
