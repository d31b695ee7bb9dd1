-- with: acks
SELECT * EXCLUDE (replied_at) FROM acks
