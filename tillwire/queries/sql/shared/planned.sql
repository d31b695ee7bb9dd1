-- with: entries, anchors
-- The delivered entries with the nearest anchor at or after them.
SELECT e.*, a.id AS anchor_id
FROM entries e ASOF JOIN anchors a ON a.source_id = e.source_id AND e.id <= a.id
WHERE e.status > 0
