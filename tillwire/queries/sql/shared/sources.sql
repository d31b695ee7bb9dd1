-- Each till's sync name, or why it has none.
SELECT source_id, host, pos_name,
       CASE WHEN setting IS NULL THEN 'missing'
            WHEN coalesce(octet_length(setting.content), 0) = 0 THEN 'unset'
            WHEN pos_name IS NULL THEN 'not_utf8' END AS error
FROM (
    SELECT *, nullif(try(decode(setting.content)), '') AS pos_name
    FROM (SELECT *, list_filter(resources, lambda r: r.name = 'POS.clientSyncName')[1] AS setting FROM tills)
)
