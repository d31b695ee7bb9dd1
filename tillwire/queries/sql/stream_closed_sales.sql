-- with: changes
WITH parts AS (
    SELECT source_id, seq, table_name, table_name = 'APP.PAYMENTS' AS pays,
           CASE WHEN table_name IN ('APP.RECEIPTS', 'APP.TICKETS') THEN image['ID']
                WHEN table_name = 'APP.TICKETLINES' THEN image['TICKET']
                WHEN table_name = 'APP.PAYMENTS' THEN image['RECEIPT'] END AS sale,
           CASE WHEN regexp_full_match(image['TOTAL'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN try_cast(image['TOTAL'] AS DECIMAL(12, 2)) ELSE 0 END AS total
    FROM changes WHERE sound AND op = 'I' AND NOT echo
)
SELECT source_id, sale, count(*) FILTER (table_name = 'APP.TICKETLINES') AS n_lines,
       count(*) FILTER (pays) AS n_payments, (sum(total) FILTER (pays))::DECIMAL(28, 2) AS paid,
       max(seq) FILTER (pays) AS closed_seq, count(DISTINCT table_name) = 4 AS complete
FROM parts WHERE sale IS NOT NULL
GROUP BY source_id, sale
HAVING bool_or(pays)
