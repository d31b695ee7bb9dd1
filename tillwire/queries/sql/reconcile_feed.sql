-- with: key_events, current_rows
WITH expected AS (
    SELECT * FROM key_events QUALIFY seq = max(seq) OVER (PARTITION BY source_id, table_name, key1, key2)
), compared AS (
    SELECT *, if(event = 'update' AND payload IS NOT NULL, list_transform(
        list_filter(payload, lambda pair: pair.value <> coalesce(members[pair.name], '')), lambda pair: pair.name
    ), []) AS differing
    FROM expected LEFT JOIN current_rows USING (source_id, table_name, key1, key2)
)
SELECT source_id, table_name, key1, key2, seq AS last_seq,
       CASE WHEN event = 'update' AND payload IS NULL THEN 'missing'
            WHEN event <> 'update' AND payload IS NOT NULL THEN 'undeleted'
            WHEN len(differing) > 0 THEN 'different' END AS finding,
       differing
FROM compared
WHERE finding IS NOT NULL
