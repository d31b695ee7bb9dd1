-- with: anchors
SELECT source_id, id, key1_val AS payment, updated_at FROM anchors
