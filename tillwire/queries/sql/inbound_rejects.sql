-- with: messages
SELECT source_id, seq, chid, key_val, reason FROM messages WHERE reason IS NOT NULL
