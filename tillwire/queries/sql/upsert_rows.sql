-- with: merged_products
SELECT * FROM merged_products WHERE action <> 'kept'
