SELECT source_id, queue, id, table_name, op, attempts, msg,
       count(*) OVER (PARTITION BY source_id, queue) AS depth,
       (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(created_at)) / 1e6 AS waiting_seconds, attempts >= 10 AS stuck
FROM (SELECT *, if(status IS NULL, 'store', 'apply') AS queue FROM outbox WHERE status IS NULL OR status <= 0)
QUALIFY id = min(id) OVER (PARTITION BY source_id, queue)
