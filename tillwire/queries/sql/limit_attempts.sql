-- with: replies
WITH numbered AS (
    SELECT source_id, seq, run_id, phase, row_number() OVER run AS attempt_no, ok, sum(ok::INT) OVER run AS successes
    FROM replies WINDOW run AS (PARTITION BY source_id, run_id, phase ORDER BY seq)
), streaks AS (
    SELECT * EXCLUDE (successes),
           count(*) FILTER (NOT ok) OVER (PARTITION BY source_id, run_id, phase, successes ORDER BY seq) AS streak
    FROM numbered
)
SELECT *, CASE WHEN streak = 10 THEN 'failures' WHEN attempt_no = 500 THEN 'budget' END AS stop_reason
FROM streaks
QUALIFY seq <= coalesce(
    min(seq) FILTER (streak = 10 OR attempt_no = 500) OVER (PARTITION BY source_id, run_id, phase), seq
)
