WITH live AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS tills_carrying FROM products WHERE is_current
), usual AS (
    SELECT id, pricesell AS usual_price, count(*) AS tills_agreeing FROM live WHERE pricesell IS NOT NULL
    GROUP BY id, pricesell
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, pricesell) = 1
)
SELECT source_id, id, pricesell, usual_price, tills_carrying, tills_agreeing
FROM live JOIN usual USING (id)
WHERE pricesell IS DISTINCT FROM usual_price
