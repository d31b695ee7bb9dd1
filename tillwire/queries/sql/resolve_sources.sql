-- with: sources
SELECT *, pos_name IS NOT NULL AND count(*) OVER (PARTITION BY pos_name) > 1 AS name_shared FROM sources
