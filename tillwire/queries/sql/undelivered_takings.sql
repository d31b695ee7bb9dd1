-- with: entries
WITH logged AS (
    SELECT source_id, key1 AS id, bool_and(coalesce(status, 0) > 0) AS delivered
    FROM entries WHERE names_row AND table_name = 'APP.PAYMENTS' GROUP BY source_id, key1
)
SELECT p.source_id, coalesce(r.money, '') AS money, count(*) AS n_payments,
       count(*) FILTER (NOT delivered) AS n_pending,
       coalesce(sum(total) FILTER (delivered), 0)::DECIMAL(28, 2) AS delivered_total,
       coalesce(sum(total) FILTER (NOT delivered), 0)::DECIMAL(28, 2) AS pending_total,
       coalesce(sum(total) FILTER (delivered IS NULL), 0)::DECIMAL(28, 2) AS unlogged_total
FROM payments p
LEFT JOIN logged l ON l.source_id = p.source_id AND l.id = p.id
LEFT JOIN receipts r ON r.source_id = p.source_id AND r.id = p.receipt
GROUP BY p.source_id, coalesce(r.money, '')
