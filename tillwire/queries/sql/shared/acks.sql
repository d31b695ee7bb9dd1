-- with: replies
-- What a till books for each store or apply reply.
SELECT source_id, seq, phase, entry_id, NOT transport_failure AS booked, ok,
       CASE WHEN transport_failure THEN NULL
            WHEN error IS NULL AND state IS NOT NULL THEN state_number
            WHEN phase = 'apply' THEN -1 END AS status,
       CASE WHEN transport_failure THEN NULL
            WHEN error IS NOT NULL THEN 'Server Sync Service Failed to ' || phase || '! Reason:' || error
            WHEN NOT has_result THEN 'Server Sync Service Failed to ' || phase || '! Reason: no result item!'
            ELSE coalesce(r.msg, '!NO SERVER ' || upper(phase) || ' RESULT MESSAGE!') END AS msg,
       CASE WHEN NOT transport_failure AND error IS NULL AND (ok OR phase = 'apply')
            THEN applied_time END AS applied_at,
       replied_at
FROM replies r
WHERE phase IN ('store', 'apply')
