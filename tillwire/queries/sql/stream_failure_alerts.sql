-- with: replies
SELECT * FROM (
    SELECT source_id, run_id, phase, seq, entry_id, replied_at AS alerted_at,
           count(*) FILTER (transport_failure) OVER ten AS transport_failures
    FROM replies WHERE NOT ok
    WINDOW ten AS (PARTITION BY source_id, run_id, phase ORDER BY seq RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)
    QUALIFY count(*) OVER ten = 10
)
QUALIFY seq = min(seq) OVER (PARTITION BY source_id, run_id, phase)
