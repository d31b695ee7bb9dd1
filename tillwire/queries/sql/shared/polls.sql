-- with: parsed_replies
SELECT source_id, seq, replied_at,
       CASE WHEN fault IS NOT NULL OR error IS NOT NULL THEN 'error'
            WHEN coalesce(json_type(doc, '$.item'), 'NULL') = 'NULL' THEN 'empty'
            ELSE 'item' END AS outcome,
       doc -> '$.item' AS item
FROM parsed_replies
WHERE phase = 'poll'
