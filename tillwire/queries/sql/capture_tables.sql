-- with: captured
SELECT * FROM captured
