WITH sides(metric, model_value, report_value, allowed) AS (
    SELECT 'fraud_rate_pct', (200000 * all_fraud + all_labelled) // nullif(2 * all_labelled, 0) / 1000,
           100 * (all_fraud / nullif(all_labelled, 0)), 0.001 FROM portfolio
    UNION ALL
    SELECT 'top_decile_pct', round(sum(pct_of_total_value::DECIMAL(38, 3)) FILTER (value_decile = 1), 1)::DOUBLE,
           100 * (sum(total_value) FILTER (value_decile = 1) / nullif(sum(total_value), 0)), 0.1
    FROM customer_values
    UNION ALL SELECT 'total_value', (SELECT sum(monthly_value) FROM trend)::DOUBLE, sum(amount)::DOUBLE, 0 FROM facts
    UNION ALL SELECT 'txn_count', (SELECT coalesce(sum(txn_count), 0) FROM customer_values), count(*), 0 FROM facts
    UNION ALL SELECT 'active_customers', (SELECT count(client_id) FROM customer_values), count(DISTINCT client_id), 0
    FROM facts
)
SELECT metric, model_value, report_value,
       coalesce(abs(model_value - report_value) <= allowed, model_value IS NULL AND report_value IS NULL) AS agrees
FROM sides
