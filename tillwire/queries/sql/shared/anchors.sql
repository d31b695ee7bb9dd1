SELECT * FROM outbox o
WHERE table_name = 'APP.PAYMENTS' AND op = 'I' AND status > 0 AND updated_at::DATE <= DATE '2024-03-02'
  AND EXISTS (SELECT 1 FROM payments p WHERE p.source_id = o.source_id AND p.id = o.key1_val)
