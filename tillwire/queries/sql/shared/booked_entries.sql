-- with: acks
-- The entries that have a booked reply, as the last one leaves them.
SELECT o.* REPLACE (
    a.replied_at AS updated_at, a.status AS status, (o.attempts + a.n)::INT AS attempts,
    a.applied_at AS applied_at, a.msg AS msg
)
FROM outbox o
JOIN (
    SELECT *, count(*) OVER (PARTITION BY source_id, entry_id) AS n FROM acks WHERE booked
    QUALIFY seq = max(seq) OVER (PARTITION BY source_id, entry_id)
) a ON a.source_id = o.source_id AND a.entry_id = o.id
