-- The tracked tables, their key columns and the order in which they are loaded.
SELECT * FROM (VALUES
    ('APP.RECEIPT_PURPOSES', 'ID', NULL, 1),
    ('APP.CLOSEDCASH', 'MONEY', NULL, 2),
    ('APP.RECEIPTS', 'ID', NULL, 3),
    ('APP.TICKETS', 'ID', NULL, 4),
    ('APP.TICKETLINES', 'TICKET', 'LINE', 5),
    ('APP.RECEIPTS_PURPOSES', 'RECEIPT_ID', NULL, 6),
    ('APP.PAYMENTS', 'ID', NULL, 7)
) AS t(table_name, first_key, second_key, load_step)
