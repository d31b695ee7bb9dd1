-- with: planned, current_rows
WITH links AS (
    SELECT source_id, 'APP.TICKETS' AS table_name, id AS key1, '' AS key2,
           'APP.RECEIPTS' AS parent_table, id AS parent_key
    FROM tickets
    UNION ALL SELECT source_id, 'APP.TICKETLINES', ticket, line::TEXT, 'APP.TICKETS', ticket FROM ticketlines
    UNION ALL SELECT source_id, 'APP.PAYMENTS', id, '', 'APP.RECEIPTS', receipt FROM payments
    UNION ALL SELECT source_id, 'APP.RECEIPTS', id, '', 'APP.CLOSEDCASH', money FROM receipts
), parents_now AS (
    SELECT source_id, table_name AS parent_table, key1 AS parent_key, true AS existed FROM current_rows
), parents_after AS (
    SELECT source_id, table_name AS parent_table, key1 AS parent_key
    FROM current_rows ANTI JOIN planned USING (source_id, table_name, key1, key2)
)
SELECT source_id, table_name, key1, key2, parent_key, if(existed, 'purge', 'missing') AS cause
FROM (SELECT * FROM links ANTI JOIN planned USING (source_id, table_name, key1, key2))
ANTI JOIN parents_after USING (source_id, parent_table, parent_key)
LEFT JOIN parents_now USING (source_id, parent_table, parent_key)
WHERE parent_key IS NOT NULL
