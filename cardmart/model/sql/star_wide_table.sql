SELECT transaction_id, client_id, amount, channel, is_fraud, age_band, income_band, credit_band, value_decile,
       card_brand, card_type, mcc_group, year_month, is_weekend
FROM wide
