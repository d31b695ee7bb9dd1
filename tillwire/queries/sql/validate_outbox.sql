-- with: entries, tracked
SELECT source_id, id, problem, table_name, status
FROM (
    SELECT *, unnest([
        if(first_key IS NULL, 'unknown_table', NULL),
        if(first_key IS NOT NULL AND NOT names_row, 'bad_key', NULL),
        if(op NOT IN ('I', 'U', 'D'), 'bad_op', NULL),
        if(status NOT IN (-1, 0, 1), 'unknown_status', NULL),
        if(created_at IS NULL, 'no_created_at', NULL),
        if(status IS NOT NULL AND (attempts < 1 OR updated_at IS NULL), 'status_without_reply', NULL)
    ]) AS problem
    FROM entries LEFT JOIN tracked USING (table_name)
)
WHERE problem IS NOT NULL
