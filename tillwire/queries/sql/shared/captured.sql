-- with: changes
SELECT source_id, seq, table_name, op, first_key AS key1_name, key1 AS key1_val, second_key AS key2_name,
       nullif(key2, '') AS key2_val, changed_at AS created_at
FROM changes
WHERE sound AND NOT echo
