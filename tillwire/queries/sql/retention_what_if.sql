WITH judged AS (
    SELECT o.source_id, o.id, o.status, o.updated_at, unnest([7, 30, 100]) AS retention_days,
           o.table_name = 'APP.PAYMENTS' AND o.op = 'I' AND o.status > 0 AND p.id IS NOT NULL AS closes_sale
    FROM outbox o LEFT JOIN payments p ON p.source_id = o.source_id AND p.id = o.key1_val
), reached AS (
    SELECT *, max(id) FILTER (is_anchor) OVER (PARTITION BY source_id, retention_days) AS reach
    FROM (SELECT *, closes_sale AND updated_at::DATE <= DATE '2024-04-01' - retention_days AS is_anchor FROM judged)
)
SELECT source_id, retention_days, count(*) FILTER (is_anchor) AS anchors, max(reach) AS last_anchor_id,
       count(*) FILTER (id <= reach AND status > 0) AS purged,
       count(*) FILTER (id <= reach AND coalesce(status, 0) <= 0) AS left_behind,
       count(*) - purged AS kept
FROM reached
GROUP BY source_id, retention_days
