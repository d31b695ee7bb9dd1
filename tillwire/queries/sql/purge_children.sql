-- with: planned
SELECT * FROM taxlines t
WHERE NOT EXISTS (
    SELECT 1 FROM planned p
    WHERE p.source_id = t.source_id AND p.table_name = 'APP.RECEIPTS' AND p.key1_val = t.receipt
)
