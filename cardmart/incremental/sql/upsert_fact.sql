SELECT t.* EXCLUDE (message_id, sent_at, use_chip), v.is_fraud, t.message_id
FROM current_transactions t LEFT JOIN verdicts v ON v.transaction_id = t.transaction_id
