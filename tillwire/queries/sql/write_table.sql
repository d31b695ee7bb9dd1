SELECT * FROM outbox
