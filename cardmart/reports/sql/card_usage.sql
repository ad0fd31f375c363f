WITH overall AS (
    SELECT card_id, count(*) AS txns, sum(amount) AS total_value, max(date_key) AS last_txn_date
    FROM facts GROUP BY card_id
),
monthly AS (
    SELECT card_id, count(*) AS months_used, max(value) AS peak_month_value
    FROM (SELECT card_id, left(date_key::VARCHAR, 7), sum(amount) AS value
          FROM facts WHERE date_key IS NOT NULL GROUP BY ALL)
    GROUP BY card_id
)
SELECT card_id, card_type, credit_limit, account_tenure_years, coalesce(txns, 0) AS txn_count, total_value,
       last_txn_date, coalesce(months_used, 0) AS active_months, peak_month_value,
       peak_month_value / nullif(credit_limit, 0) AS peak_utilisation
FROM cards LEFT JOIN overall USING (card_id) LEFT JOIN monthly USING (card_id)
