-- with: acks
SELECT * FROM acks WHERE phase = 'apply'
