SELECT DISTINCT * FROM change_feed
WHERE translate(changed_by, 'apsyncrv', 'APSYNCRV') IS DISTINCT FROM 'APPSYNCSRV'
