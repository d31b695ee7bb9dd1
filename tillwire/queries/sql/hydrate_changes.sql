-- with: hydrated
SELECT source_id, id, table_name, op,
       CASE WHEN NOT names_row THEN 'unknown' WHEN row_found THEN 'found' ELSE 'missing' END AS lookup, payload
FROM hydrated
