-- Every current row of a tracked table with its payload.
SELECT source_id, table_name, key1, key2,
       coalesce(list_transform(
           list_sort(list_filter(map_keys(texts), lambda name: name <> 'ATTRIBUTES')),
           lambda name: {'name': name, 'value': coalesce(texts[name], '')}
       ), []) AS payload
FROM (
    SELECT source_id, 'APP.RECEIPTS' AS table_name, id AS key1, '' AS key2,
           MAP {'ID': id, 'MONEY': money, 'DATENEW': strftime(datenew, '%Y-%m-%d %H:%M:%S.%g')} AS texts
    FROM receipts
    UNION ALL
    SELECT source_id, 'APP.TICKETS', id, '',
           MAP {'ID': id, 'TICKETID': ticketid::TEXT, 'TICKETTYPE': tickettype::TEXT, 'PERSON': person,
                'BUYER': buyer}
    FROM tickets
    UNION ALL
    SELECT source_id, 'APP.TICKETLINES', ticket, line::TEXT,
           MAP {'TICKET': ticket, 'LINE': line::TEXT, 'PRODUCT': product, 'UNITS': units::TEXT,
                'PRICE': price::TEXT, 'TAXID': taxid}
    FROM ticketlines
    UNION ALL
    SELECT source_id, 'APP.PAYMENTS', id, '',
           MAP {'ID': id, 'RECEIPT': receipt, 'TENDER': tender, 'TOTAL': total::TEXT, 'NOTE': note}
    FROM payments
    UNION ALL
    SELECT source_id, table_name, row_key, '',
           map_from_entries(list_transform(
               list_distinct(json_keys(doc)), lambda name: (name, json_extract_string(doc, '/' || name))
           ))
    FROM (
        SELECT *, CASE WHEN json_valid(image) AND NOT regexp_matches(
            regexp_replace(image, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
        ) THEN image END AS doc
        FROM side_rows
    )
    WHERE table_name IN ('APP.CLOSEDCASH', 'APP.RECEIPTS_PURPOSES', 'APP.RECEIPT_PURPOSES')
)
