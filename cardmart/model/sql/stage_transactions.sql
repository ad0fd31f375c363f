SELECT transaction_id, transaction_ts, client_id, card_id, amount, channel, merchant_id, merchant_city,
       merchant_state, mcc_code, error_category
FROM facts
