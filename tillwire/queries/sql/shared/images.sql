-- The texts in the feed that are images, as maps. DuckDB also accepts trailing commas, NaN and Infinity.
SELECT doc,
       map_from_entries(list_transform(
           list_distinct(json_keys(doc)), lambda name: (name, json_extract_string(doc, '/' || name))
       )) AS members
FROM (
    SELECT CASE WHEN json_valid(text) THEN text END AS doc
    FROM (SELECT old_row AS text FROM change_feed UNION SELECT new_row FROM change_feed)
)
WHERE json_type(doc) = 'OBJECT'
  AND NOT regexp_matches(regexp_replace(doc, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
