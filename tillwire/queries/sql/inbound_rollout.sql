SELECT * EXCLUDE (times), times[1] AS first_applied_at, times[(9 * len(times) + 9) // 10] AS p90_applied_at,
       times[-1] AS last_applied_at
FROM (
    SELECT chid, count(*) AS tills, count(*) FILTER (status > 0) AS applied, count(*) FILTER (status < 0) AS failed,
           count(*) FILTER (status = 0 OR status IS NULL) AS waiting,
           list(applied_at ORDER BY applied_at) FILTER (status > 0 AND applied_at IS NOT NULL) AS times
    FROM (SELECT * FROM inbox QUALIFY id = max(id) OVER (PARTITION BY source_id, chid))
    GROUP BY chid
)
