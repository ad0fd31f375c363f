SELECT client_id, age_band, income_band, credit_band,
       (SELECT count(*) FROM raw_cards k WHERE k.client_id = c.client_id) AS cards_held
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_transactions t WHERE t.client_id = c.client_id)
