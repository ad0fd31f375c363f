WITH merged_customers AS (
    FROM customer_versions QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY message_id DESC NULLS LAST) = 1
),
merged_facts AS (
    SELECT t.*, coalesce(late.is_fraud, early.is_fraud) AS is_fraud
    FROM current_transactions t
    LEFT JOIN verdicts early USING (transaction_id)
    LEFT JOIN feed_verdicts late USING (transaction_id)
)
SELECT 'fact_transactions' AS table_name, count(*) AS row_count, sum(amount) AS money_total,
       NULL::DOUBLE AS mean_elapsed, count(is_fraud) AS labelled_txns, count(*) FILTER (is_fraud) AS fraud_txns,
       NULL::BIGINT AS orphan_facts
FROM merged_facts
UNION ALL
SELECT 'dim_customer', count(*), sum(yearly_income), NULL, NULL, NULL,
       (SELECT count(*) FROM merged_facts ANTI JOIN merged_customers USING (client_id))
FROM merged_customers
UNION ALL
SELECT 'dim_card', count(*), sum(credit_limit), avg(round((DATE '2019-11-30' - acct_open_date) * 40 / 1461) / 10),
       NULL, NULL, (SELECT count(*) FROM merged_facts ANTI JOIN current_cards USING (card_id))
FROM current_cards
UNION ALL
SELECT 'dim_mcc', count(*), NULL, NULL, NULL, NULL,
       (SELECT count(*) FROM merged_facts ANTI JOIN categories USING (mcc_code))
FROM categories
UNION ALL
SELECT 'dim_date', DATE '2019-12-01' - DATE '2010-01-01', NULL, NULL, NULL, NULL,
       count(*) - count(*) FILTER (date_key BETWEEN '2010-01-01' AND '2019-11-30')
FROM merged_facts
UNION ALL
SELECT 'customer_value', count(*), sum(total_value), avg(recency_days), NULL, NULL, NULL
FROM scoped_values WHERE scope = 'current'
UNION ALL
SELECT 'monthly_trend', count(*), sum(monthly_value), NULL, NULL, NULL, NULL FROM scoped_trends WHERE scope = 'current'
