-- with: named_tills
WITH RECURSIVE held AS (
    SELECT source_id, 'receipt' AS kind, id FROM receipts
    UNION ALL SELECT source_id, 'payment', id FROM payments
    UNION ALL SELECT source_id, 'name', pos_name FROM named_tills
), links AS (
    SELECT one.source_id, other.source_id AS other_id, kind, id
    FROM held one JOIN held other USING (kind, id) WHERE one.source_id <> other.source_id
), reached AS (
    SELECT source_id, other_id FROM links
    UNION SELECT r.source_id, l.other_id FROM reached r JOIN links l ON l.source_id = r.other_id
)
SELECT * FROM (SELECT source_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN (
    SELECT source_id, count(DISTINCT id) FILTER (kind = 'receipt') AS shared_receipts,
           count(DISTINCT id) FILTER (kind = 'payment') AS shared_payments
    FROM links GROUP BY ALL
) USING (source_id)
