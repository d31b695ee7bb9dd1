-- with: merged_products
SELECT * EXCLUDE (action) FROM merged_products
