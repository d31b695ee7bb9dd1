-- with: changes
WITH RECURSIVE moves AS (
    SELECT source_id, seq, table_name, old_key1, old_key2, key1, key2, (
        SELECT min(n.seq) FROM changes n
        WHERE n.renamed AND n.source_id = c.source_id AND n.table_name = c.table_name
          AND n.old_key1 = c.key1 AND n.old_key2 = c.key2 AND n.seq > c.seq
    ) AS next_seq
    FROM changes c WHERE renamed
), paths AS (
    SELECT source_id, seq, table_name, old_key1, old_key2, key1 AS final_key1, key2 AS final_key2,
           seq AS last_seq, 1::BIGINT AS hops, next_seq
    FROM moves
    UNION ALL
    SELECT p.source_id, p.seq, p.table_name, p.old_key1, p.old_key2, m.key1, m.key2, m.seq, p.hops + 1, m.next_seq
    FROM paths p JOIN moves m ON m.source_id = p.source_id AND m.seq = p.next_seq
)
SELECT * EXCLUDE (next_seq) FROM paths WHERE next_seq IS NULL
