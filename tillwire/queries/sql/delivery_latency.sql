WITH timed AS (
    SELECT source_id, (epoch_us(applied_at) - epoch_us(created_at)) / 1e6 AS seconds
    FROM outbox WHERE status > 0 AND created_at IS NOT NULL AND applied_at IS NOT NULL
), sorted AS (
    SELECT source_id, count(*) FILTER (seconds >= 0) AS n, count(*) FILTER (seconds < 0) AS negative,
           list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS times,
           count(*) FILTER (seconds > 86400) AS over_one_day
    FROM timed GROUP BY source_id
)
SELECT source_id, n, negative, times[(50 * n + 99) // 100] AS p50_seconds,
       times[(95 * n + 99) // 100] AS p95_seconds, times[n] AS max_seconds, list_avg(times) AS mean_seconds,
       over_one_day
FROM sorted
