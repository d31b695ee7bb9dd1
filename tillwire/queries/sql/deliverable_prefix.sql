-- with: hydrated
SELECT source_id, id, row_number() OVER (PARTITION BY source_id ORDER BY id) AS position,
       min(id) FILTER (NOT row_found) OVER (PARTITION BY source_id) AS blocker_id
FROM hydrated WHERE status IS NULL
QUALIFY blocker_id IS NULL OR id < blocker_id
