-- with: parsed_replies
-- Each reply with its outcome.
SELECT *,
       CASE WHEN regexp_full_match(applied_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(applied_date AS TIMESTAMP) END AS applied_time,
       CASE WHEN regexp_full_match(state, ' *-?[0-9]+ *') THEN try_cast(state AS INT) END AS state_number,
       fault IS NOT NULL OR coalesce(phase IN ('store', 'apply') AND error IS NULL AND (
           state IS NOT NULL AND state_number IS NULL
           OR applied_date <> '' AND applied_time IS NULL AND (phase = 'apply' OR state IN ('0', '1'))
       ), false) AS transport_failure,
       coalesce(NOT transport_failure AND error IS NULL AND (
           phase = 'poll' OR phase = 'store' AND state IN ('0', '1') OR phase = 'apply' AND state = '1'
       ), false) AS ok
FROM parsed_replies
