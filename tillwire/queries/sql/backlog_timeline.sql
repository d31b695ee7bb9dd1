WITH moves AS (
    SELECT source_id, created_at::DATE AS day, 1 AS step FROM outbox WHERE created_at IS NOT NULL
    UNION ALL
    SELECT source_id, if(updated_at > created_at, updated_at, created_at)::DATE, -1
    FROM outbox WHERE created_at IS NOT NULL AND status > 0
)
SELECT source_id, day, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       (sum(sum(step)) OVER (PARTITION BY source_id ORDER BY day))::BIGINT AS backlog
FROM moves
GROUP BY source_id, day
