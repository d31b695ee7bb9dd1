-- with: replies
WITH used AS (
    SELECT * FROM replies WHERE phase IN ('store', 'apply') AND ok AND entry_id IS NOT NULL
), stores AS (
    SELECT * FROM used WHERE phase = 'store' QUALIFY seq = min(seq) OVER (PARTITION BY source_id, entry_id)
)
SELECT s.source_id, s.entry_id, s.seq AS store_seq, s.replied_at AS stored_at, c.seq AS apply_seq,
       (epoch_us(c.replied_at) - epoch_us(s.replied_at)) / 1e6 AS lag_seconds, c.seq IS NULL AS waiting
FROM stores s
ASOF LEFT JOIN (SELECT * FROM used WHERE state = '1') c
  ON c.source_id = s.source_id AND c.entry_id = s.entry_id AND s.seq <= c.seq
