-- with: replies
WITH timed AS (
    SELECT source_id, ok, date_trunc('hour', replied_at) AS hour_start FROM replies
), bad_hours AS (
    SELECT hour_start, hour_start - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour_start) AS incident
    FROM timed GROUP BY hour_start HAVING count(*) >= 20 AND 2 * count(*) FILTER (NOT ok) > count(*)
)
SELECT min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at, count(*) AS replies,
       count(*) FILTER (NOT ok) AS failures, count(DISTINCT source_id) FILTER (NOT ok) AS tills_affected
FROM timed JOIN bad_hours USING (hour_start)
GROUP BY incident
