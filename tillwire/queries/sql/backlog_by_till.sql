SELECT source_id, host, count(id) FILTER (status IS NULL) AS unsent, count(id) FILTER (status = 0) AS stored,
       count(id) FILTER (status < 0) AS failed, count(id) FILTER (status > 0) AS applied,
       coalesce(sum(attempts) FILTER (coalesce(status, 0) <= 0), 0)::BIGINT AS pending_attempts,
       min(created_at) FILTER (coalesce(status, 0) <= 0) AS oldest_pending_at, max(updated_at) AS last_reply_at
FROM tills FULL JOIN outbox USING (source_id)
GROUP BY ALL
