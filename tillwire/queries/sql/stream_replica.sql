-- with: key_events
SELECT source_id, members['ID'] AS id, members['RECEIPT'] AS receipt, members['TENDER'] AS tender,
       CASE WHEN regexp_full_match(members['TOTAL'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            THEN try_cast(members['TOTAL'] AS DECIMAL(12, 2)) END AS total,
       members['NOTE'] AS note, seq AS last_seq
FROM key_events WHERE NOT echo AND table_name = 'APP.PAYMENTS'
QUALIFY seq = max(seq) OVER (PARTITION BY source_id, key1) AND event = 'update'
