-- with: tracked, images
-- Each change once, with its images, its keys and what kind of change it is.
SELECT *,
       first_key IS NOT NULL AND op IN ('I', 'U', 'D') AND key1 IS NOT NULL AND key2 IS NOT NULL AS sound,
       old_key1 IS NOT NULL AND old_key2 IS NOT NULL AS had_key,
       sound AND op = 'U' AND had_key AND (old_key1 <> key1 OR old_key2 <> key2) AS renamed
FROM (
    SELECT *,
           image[first_key] AS key1,
           CASE WHEN second_key IS NULL THEN ''
                WHEN regexp_full_match(image['LINE'], ' *-?[0-9]+ *')
                THEN try_cast(image['LINE'] AS INT)::TEXT END AS key2,
           old_image[first_key] AS old_key1,
           CASE WHEN second_key IS NULL THEN ''
                WHEN regexp_full_match(old_image['LINE'], ' *-?[0-9]+ *')
                THEN try_cast(old_image['LINE'] AS INT)::TEXT END AS old_key2
    FROM (
        SELECT f.*, first_key, second_key, o.members AS old_image, n.members AS new_image,
               CASE WHEN op = 'D' THEN o.members ELSE n.members END AS image,
               coalesce(translate(changed_by, 'apsyncrv', 'APSYNCRV') = 'APPSYNCSRV', false) AS echo
        FROM (SELECT *, count(*) AS copies FROM change_feed GROUP BY ALL) f
        LEFT JOIN tracked USING (table_name)
        LEFT JOIN images o ON o.doc = f.old_row
        LEFT JOIN images n ON n.doc = f.new_row
    )
)
