-- with: polls
-- The inbound messages, each with the reason, if any, for which it is rejected.
WITH fields AS (
    SELECT source_id, seq, replied_at, item ->> '$.CHID' AS chid, item ->> '$.TABLENAME' AS table_name,
           item ->> '$.KEYNAME' AS key_name, item ->> '$.KEYVAL' AS key_val, item ->> '$.CRDATE' AS made,
           map_from_entries(list_transform(
               list_distinct(json_keys(item, '$.VALUES')),
               lambda name: (name, json_extract_string(item, '/VALUES/' || name))
           )) AS cells
    FROM polls WHERE outcome = 'item'
)
SELECT *,
       CASE WHEN regexp_full_match(made, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(made AS TIMESTAMP) END AS created_at,
       CASE WHEN table_name <> 'APP.PRODUCTS' THEN 'unknown_table'
            WHEN key_name <> 'ID' THEN 'unknown_key'
            WHEN coalesce(cardinality(cells), 0) = 0 THEN 'empty'
            WHEN NOT list_has_all(['CODE', 'TITLE', 'PRICESELL', 'PACKSIZE', 'ONSALE'], map_keys(cells))
                THEN 'unknown_column'
            WHEN NOT regexp_full_match(cells['PRICESELL'], '|-?[0-9]{1,10}(\.[0-9]{1,2})?')
              OR NOT regexp_full_match(cells['PACKSIZE'], '| *-?[0-9]+ *')
              OR cells['PACKSIZE'] <> '' AND try_cast(cells['PACKSIZE'] AS INT) IS NULL
              OR translate(cells['ONSALE'], 'TRUEFALS', 'truefals') NOT IN ('', 'true', 'false')
                THEN 'bad_value' END AS reason
FROM fields
WHERE chid IS NOT NULL AND table_name IS NOT NULL AND key_name IS NOT NULL AND key_val IS NOT NULL
