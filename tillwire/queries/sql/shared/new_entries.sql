-- with: captured, last_ids
SELECT source_id, coalesce(last_id, 0) + row_number() OVER (PARTITION BY source_id ORDER BY seq) AS id,
       table_name, op, key1_name, key1_val, key2_name, key2_val, created_at,
       NULL::TIMESTAMP AS updated_at, NULL::INT AS status, 0 AS attempts, NULL::TIMESTAMP AS applied_at,
       NULL::TEXT AS msg
FROM captured LEFT JOIN last_ids USING (source_id)
