-- with: tracked
-- Outbox entries with the key of the row that they name, if they name one.
SELECT * EXCLUDE (line), CASE WHEN names_row THEN key1_val END AS key1, CASE WHEN names_row THEN line END AS key2
FROM (
    SELECT o.*,
           CASE WHEN second_key IS NULL THEN ''
                WHEN regexp_full_match(key2_val, ' *-?[0-9]+ *') THEN try_cast(key2_val AS INT)::TEXT END AS line,
           coalesce(key1_name = first_key AND key2_name IS NOT DISTINCT FROM second_key AND line IS NOT NULL, false)
               AS names_row
    FROM outbox o LEFT JOIN tracked USING (table_name)
)
