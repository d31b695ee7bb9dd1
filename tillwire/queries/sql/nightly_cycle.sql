-- with: booked_outbox, new_entries
WITH reach AS (
    SELECT source_id, max(id) AS last_anchor_id
    FROM booked_outbox o
    WHERE table_name = 'APP.PAYMENTS' AND op = 'I' AND status > 0 AND updated_at::DATE <= DATE '2024-03-25'
      AND EXISTS (SELECT 1 FROM payments p WHERE p.source_id = o.source_id AND p.id = o.key1_val)
    GROUP BY source_id
)
SELECT o.* FROM booked_outbox o LEFT JOIN reach USING (source_id)
WHERE NOT coalesce(status > 0 AND id <= last_anchor_id, false)
UNION ALL
SELECT * FROM new_entries
