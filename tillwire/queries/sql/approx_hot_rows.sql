-- with: entries
SELECT source_id, table_name, key1, key2, count(*) AS entries,
       greatest(3, ceil(sum(count(*)) OVER () / 5000))::BIGINT AS threshold
FROM entries WHERE names_row
GROUP BY source_id, table_name, key1, key2
QUALIFY count(*) >= threshold
