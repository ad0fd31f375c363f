SELECT transaction_id, f.is_fraud AS old_is_fraud, v.is_fraud AS new_is_fraud, message_id,
       coalesce(CASE WHEN v.is_fraud THEN amount WHEN f.is_fraud THEN -amount END, 0) AS exposure_change
FROM facts f JOIN feed_verdicts v USING (transaction_id)
WHERE f.is_fraud IS DISTINCT FROM v.is_fraud
