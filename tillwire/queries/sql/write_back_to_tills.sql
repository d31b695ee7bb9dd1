-- with: booked_outbox, marked_entries, merged_products, entries, current_rows
WITH released AS (
    SELECT source_id, id,
           min(id) FILTER (is_anchor) OVER (PARTITION BY source_id ORDER BY id DESC) AS anchor_id
    FROM (
        SELECT *, table_name = 'APP.PAYMENTS' AND op = 'I' AND updated_at::DATE <= DATE '2024-03-02'
                  AND EXISTS (FROM payments p WHERE p.source_id = o.source_id AND p.id = o.key1_val) AS is_anchor
        FROM booked_outbox o WHERE status > 0
    )
), purged AS (
    SELECT source_id, id, table_name, key1, key2, key1_val,
           row_number() OVER (PARTITION BY source_id ORDER BY anchor_id, id DESC) AS delete_order
    FROM released JOIN entries USING (source_id, id) WHERE anchor_id IS NOT NULL
), new_rows AS (
    SELECT source_id, 'APP.PRODUCTS' AS target, id AS key1, if(action = 'inserted', 'I', 'U') AS kind, 1 AS step,
           MAP {'CODE': code, 'ID': id, 'ONSALE': onsale::TEXT, 'PACKSIZE': packsize::TEXT,
                'PRICESELL': pricesell::TEXT, 'TITLE': title} AS texts
    FROM merged_products
    SEMI JOIN (
        SELECT source_id, id, code, title, pricesell, packsize, onsale FROM merged_products
        EXCEPT SELECT source_id, id, code, title, pricesell, packsize, onsale FROM products WHERE is_current
    ) USING (source_id, id)
    UNION ALL
    SELECT source_id, target, id::TEXT, kind, step,
           map_concat(own, MAP {
               'ID': id::TEXT, 'TABLE_NAME': table_name, 'STATUS': status::TEXT, 'ATTEMPTS': attempts::TEXT, 'MSG': msg,
               'CREATED_AT': strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'),
               'UPDATED_AT': strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'),
               'APPLIED_AT': strftime(applied_at, '%Y-%m-%d %H:%M:%S.%f')
           })
    FROM (
        SELECT *, 'APP.SYNCDATAIN' AS target, 'I' AS kind, 2 AS step,
               MAP {'CHID': chid, 'KEY_NAME': key_name, 'KEY_VAL': key_val} AS own
        FROM marked_entries QUALIFY id = max(id) OVER (PARTITION BY source_id, chid)
        UNION ALL BY NAME
        SELECT *, 'APP.SYNCDATAOUT' AS target, 'U' AS kind, 3 AS step,
               MAP {'OP': op, 'KEY1_NAME': key1_name, 'KEY1_VAL': key1_val, 'KEY2_NAME': key2_name,
                    'KEY2_VAL': key2_val} AS own
        FROM (FROM booked_outbox EXCEPT FROM outbox) ANTI JOIN purged USING (source_id, id)
    )
), deletes AS (
    SELECT source_id, 'APP.SYNCDATAIN' AS target, id::TEXT AS key1, '' AS key2, 0 AS delete_order, 2 AS step
    FROM inbox SEMI JOIN marked_entries USING (source_id, chid)
    UNION ALL
    SELECT source_id, 'APP.TAXLINES', key1_val, '', delete_order, 4 FROM purged p
    WHERE table_name = 'APP.RECEIPTS'
      AND EXISTS (FROM taxlines t WHERE t.source_id = p.source_id AND receipt = key1_val)
    UNION ALL
    SELECT source_id, table_name, key1, key2, delete_order, 5
    FROM purged SEMI JOIN current_rows USING (source_id, table_name, key1, key2)
    UNION ALL
    SELECT source_id, 'APP.SYNCDATAOUT', id::TEXT, '', delete_order, 6 FROM purged
)
SELECT source_id, target AS table_name, key1, '' AS key2, kind AS op, 0::BIGINT AS delete_order, step,
       [{'name': name, 'value': texts[name]} FOR name IN list_sort(map_keys(texts))] AS new_values
FROM new_rows
UNION ALL
SELECT source_id, target, key1, key2, 'D', min(delete_order), step, [] FROM deletes GROUP BY ALL
