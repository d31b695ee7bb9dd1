-- with: replies
SELECT source_id, seq, phase, entry_id,
       CASE WHEN times_before > 0 THEN 'repeat' WHEN highest_before > entry_id THEN 'out_of_order' END AS finding,
       highest_before, times_before
FROM (
    SELECT *,
           max(entry_id) OVER (
               PARTITION BY source_id, phase ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS highest_before,
           row_number() OVER (PARTITION BY source_id, phase, entry_id ORDER BY seq) - 1 AS times_before
    FROM replies WHERE phase IN ('store', 'apply') AND ok AND entry_id IS NOT NULL
)
WHERE finding IS NOT NULL
