WITH keys(table_name, row_count, filled, distinct_keys) AS (
    SELECT 'fact_transactions', count(*), count(transaction_id), count(DISTINCT transaction_id) FROM facts
    UNION ALL SELECT 'dim_customer', count(*), count(client_id), count(DISTINCT client_id) FROM customers
    UNION ALL SELECT 'dim_card', count(*), count(card_id), count(DISTINCT card_id) FROM cards
    UNION ALL SELECT 'dim_mcc', count(*), count(mcc_code), count(DISTINCT mcc_code) FROM categories
    UNION ALL SELECT 'dim_date', count(*), count(date_key), count(DISTINCT date_key) FROM calendar
)
SELECT table_name, row_count, distinct_keys, row_count - filled AS null_keys, filled - distinct_keys AS surplus_rows,
       row_count = distinct_keys AS passed
FROM keys
