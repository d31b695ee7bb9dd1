-- with: replies
WITH stretches AS (
    SELECT *, sum(ok::INT) OVER (PARTITION BY source_id, run_id, phase ORDER BY seq) AS successes FROM replies
), streaks AS (
    SELECT *, count(*) FILTER (NOT ok) OVER (PARTITION BY source_id, run_id, phase, successes) AS streak
    FROM stretches
)
SELECT source_id, run_id, phase, count(*) AS requests, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (transport_failure) AS transport_failures,
       requests - succeeded - transport_failures AS refused, count(DISTINCT entry_id) AS entries,
       max(streak) AS longest_streak, arg_min(replied_at, seq) AS started_at, arg_max(replied_at, seq) AS ended_at
FROM streaks
GROUP BY source_id, run_id, phase
