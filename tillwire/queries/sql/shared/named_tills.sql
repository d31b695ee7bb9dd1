-- with: sources
SELECT source_id, pos_name, host FROM sources WHERE pos_name IS NOT NULL
