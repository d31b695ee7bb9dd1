-- with: booked_outbox
SELECT source_id, id, status, attempts, updated_at, applied_at, msg FROM booked_outbox
