-- with: replies
SELECT source_id, len(offsets) AS n, offsets[(n + 1) // 2] AS median_seconds, offsets[1] AS min_seconds,
       offsets[n] AS max_seconds, abs(median_seconds) > 300 AS clock_wrong
FROM (
    SELECT source_id, list_sort(list((epoch_us(applied_time) - epoch_us(replied_at)) / 1e6)) AS offsets
    FROM replies WHERE phase IN ('store', 'apply') AND ok AND applied_time IS NOT NULL
    GROUP BY source_id
)
