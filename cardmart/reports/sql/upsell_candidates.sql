SELECT client_id, value_decile, total_value, recency_days, income_band, credit_band, debt_to_income
FROM customers JOIN customer_values USING (client_id)
WHERE value_decile <= 5 AND recency_days <= 90 AND credit_score >= 670
  AND NOT EXISTS (SELECT 1 FROM cards WHERE cards.client_id = customers.client_id AND card_type = 'Credit')
