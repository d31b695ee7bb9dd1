WITH series AS (
    SELECT 'outbox' AS dataset, source_id, id AS number, created_at AS seen_at FROM outbox
    UNION
    SELECT 'change_feed', source_id, seq, changed_at FROM change_feed
)
SELECT dataset, source_id, number + 1 AS gap_start, lead(number) OVER rising - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing, seen_at AS before_at, lead(seen_at) OVER rising AS after_at
FROM series
WINDOW rising AS (PARTITION BY dataset, source_id ORDER BY number)
QUALIFY missing > 0
