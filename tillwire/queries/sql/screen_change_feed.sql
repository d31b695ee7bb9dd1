-- with: changes
SELECT source_id, seq, table_name, op, copies,
       CASE WHEN first_key IS NULL THEN 'untracked'
            WHEN op NOT IN ('I', 'U', 'D') THEN 'bad_op'
            WHEN image IS NULL THEN 'bad_image'
            WHEN NOT sound THEN 'no_key'
            WHEN echo THEN 'echo'
            ELSE 'captured' END AS verdict
FROM changes
