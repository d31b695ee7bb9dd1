-- with: changes
WITH undone AS (
    SELECT * FROM changes WHERE sound AND table_name = 'APP.PAYMENTS' AND (op <> 'U' OR had_key)
    QUALIFY seq >= min(seq) FILTER (changed_at >= TIMESTAMP '2024-03-25') OVER (PARTITION BY source_id)
), steps AS (
    SELECT source_id, key1 AS id, seq, 1 AS step, NULL AS members FROM undone WHERE op IN ('I', 'U')
    UNION ALL
    SELECT source_id, old_key1, seq, 2, old_image FROM undone WHERE op IN ('U', 'D')
)
SELECT *, false AS restored FROM payments ANTI JOIN steps USING (source_id, id)
UNION ALL
SELECT source_id, id, members['RECEIPT'], members['TENDER'],
       CASE WHEN regexp_full_match(members['TOTAL'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            THEN try_cast(members['TOTAL'] AS DECIMAL(12, 2)) END,
       members['NOTE'], true
FROM steps
QUALIFY row_number() OVER (PARTITION BY source_id, id ORDER BY seq, step DESC) = 1 AND step = 2
