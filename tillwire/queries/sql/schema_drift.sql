-- with: changes
WITH totals AS (
    SELECT table_name, count(*) AS all_changes, count(DISTINCT source_id) AS all_tills
    FROM changes WHERE new_image IS NOT NULL GROUP BY table_name
), cells AS (
    SELECT source_id, table_name, changed_at, unnest(map_keys(new_image)) AS column_name,
           unnest(map_values(new_image)) AS value
    FROM changes
)
SELECT table_name, column_name, count(*) AS changes, count(*) FILTER (value IS NULL) AS null_values,
       all_changes - count(*) AS lacking, count(DISTINCT source_id) AS tills,
       all_tills - count(DISTINCT source_id) AS tills_without,
       min(changed_at) AS first_seen, max(changed_at) AS last_seen
FROM cells JOIN totals USING (table_name)
GROUP BY table_name, column_name, all_changes, all_tills
