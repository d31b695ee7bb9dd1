-- Each reply once, with the fields of its body. DuckDB also accepts trailing commas, NaN and Infinity.
WITH valid AS (
    SELECT *,
           CASE WHEN json_valid(body) AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
           ) THEN body END AS text
    FROM (SELECT DISTINCT * FROM service_replies)
), checked AS (
    SELECT *,
           CASE WHEN content_type IS NULL OR NOT contains(content_type, 'application/json') THEN 'content_type'
                WHEN coalesce(body, '') = '' THEN 'empty'
                WHEN text IS NULL OR json_type(text) <> 'OBJECT'
                  OR json_type(text, '$.resultItem') NOT IN ('NULL', 'OBJECT') THEN 'bad_json' END AS fault,
           CASE WHEN fault IS NULL THEN text END AS doc
    FROM valid
)
SELECT * EXCLUDE (text),
       doc ->> '$.error' AS error,
       coalesce(json_type(doc, '$.resultItem') = 'OBJECT', false) AS has_result,
       doc ->> '$.resultItem.STATE' AS state,
       doc ->> '$.resultItem.MSG' AS msg,
       doc ->> '$.resultItem.APPLIED_DATE' AS applied_date
FROM checked
