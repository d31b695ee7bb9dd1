-- with: parsed_replies
SELECT source_id, seq, phase, fault, error, has_result, state, msg, applied_date FROM parsed_replies
