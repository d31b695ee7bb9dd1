-- with: changes
SELECT date_trunc('hour', changed_at) AS hour_start, table_name,
       count(*) FILTER (op = 'I' AND NOT echo) AS inserts, count(*) FILTER (op = 'U' AND NOT echo) AS updates,
       count(*) FILTER (op = 'D' AND NOT echo) AS deletes, count(*) FILTER (echo) AS echoes,
       count(DISTINCT source_id) AS tills
FROM changes WHERE sound AND changed_at IS NOT NULL
GROUP BY 1, 2
