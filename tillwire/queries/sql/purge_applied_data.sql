-- with: planned
WITH stored AS (
    SELECT 'receipts' AS dataset, source_id, 'APP.RECEIPTS' AS table_name, id AS key1, '' AS key2 FROM receipts
    UNION ALL SELECT 'tickets', source_id, 'APP.TICKETS', id, '' FROM tickets
    UNION ALL SELECT 'ticketlines', source_id, 'APP.TICKETLINES', ticket, line::TEXT FROM ticketlines
    UNION ALL SELECT 'payments', source_id, 'APP.PAYMENTS', id, '' FROM payments
    UNION ALL
    SELECT 'side_rows', source_id,
           if(table_name IN ('APP.CLOSEDCASH', 'APP.RECEIPTS_PURPOSES', 'APP.RECEIPT_PURPOSES'), table_name, NULL),
           row_key, ''
    FROM side_rows
), fates AS (
    SELECT dataset, source_id, EXISTS (
        SELECT 1 FROM planned p
        WHERE p.source_id = s.source_id AND p.table_name = s.table_name AND p.key1 = s.key1 AND p.key2 = s.key2
    ) AS removed
    FROM stored s
    UNION ALL
    SELECT 'taxlines', source_id, EXISTS (
        SELECT 1 FROM planned p
        WHERE p.source_id = t.source_id AND p.table_name = 'APP.RECEIPTS' AND p.key1_val = t.receipt
    )
    FROM taxlines t
    UNION ALL
    SELECT 'outbox', source_id, EXISTS (SELECT 1 FROM planned p WHERE p.source_id = o.source_id AND p.id = o.id)
    FROM outbox o
)
SELECT dataset, source_id, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (NOT removed) AS rows_after
FROM fates
GROUP BY dataset, source_id
