SELECT card_id, merchant_id, transaction_ts, amount, min(transaction_id) AS first_transaction_id,
       count(*) AS charges, sum(amount) - amount AS excess_value
FROM facts
WHERE error_category IS NULL AND amount > 0
  AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_ts IS NOT NULL
GROUP BY card_id, merchant_id, transaction_ts, amount
HAVING count(*) > 1
