WITH stored(table_name, row_count) AS (
    SELECT 'transactions', count(*) FROM raw_transactions
    UNION ALL SELECT 'users', count(*) FROM raw_users
    UNION ALL SELECT 'cards', count(*) FROM raw_cards
    UNION ALL SELECT 'mcc', count(*) FROM mcc_codes
    UNION ALL SELECT 'fraud_labels', count(*) FROM verdicts
    UNION ALL FROM model_sizes
),
-- The row counts that came with the first full delivery.
delivered(stage, table_name, expected) AS (
    VALUES ('staging', 'transactions', 13305915), ('staging', 'users', 2000), ('staging', 'cards', 6146),
           ('staging', 'mcc', 109), ('staging', 'fraud_labels', 8914963),
           ('dimensions', 'dim_customer', 2000), ('dimensions', 'dim_card', 6146), ('dimensions', 'dim_mcc', 109),
           ('dimensions', 'dim_date', 3591), ('fact', 'fact_transactions', 13305915),
           ('analysis', 'customer_value', 1219), ('analysis', 'monthly_trend', 118)
)
SELECT stage, table_name, row_count, expected::BIGINT AS expected, row_count - expected AS difference,
       row_count = expected AS passed
FROM delivered JOIN stored USING (table_name)
