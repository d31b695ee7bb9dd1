-- with: changes
SELECT source_id, seq, column_name, table_name, key1, key2, old_image[column_name] AS old_value,
       new_image[column_name] AS new_value, changed_at, changed_by
FROM (
    SELECT *, unnest(list_distinct(list_concat(map_keys(old_image), map_keys(new_image)))) AS column_name
    FROM changes WHERE sound AND op = 'U' AND old_image IS NOT NULL
)
WHERE column_name <> 'ATTRIBUTES' AND old_value IS DISTINCT FROM new_value
