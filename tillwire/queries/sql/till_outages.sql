-- with: replies
WITH stretches AS (
    SELECT *, count(*) FILTER (NOT transport_failure) OVER till AS reached, lead(replied_at) OVER till AS next_at
    FROM replies WINDOW till AS (PARTITION BY source_id ORDER BY seq)
)
SELECT source_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failures,
       count(DISTINCT run_id) AS runs, arg_min(replied_at, seq) AS started_at,
       arg_max_null(next_at, seq) AS recovered_at
FROM stretches WHERE transport_failure
GROUP BY source_id, reached
HAVING count(*) >= 10
