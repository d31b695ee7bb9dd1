-- with: merged_products
SELECT * EXCLUDE (last_seq) FROM merged_products
