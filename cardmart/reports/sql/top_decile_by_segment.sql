WITH banded AS (
    SELECT unnest(['age_band', 'income_band', 'credit_band']) AS attribute,
           unnest([age_band, income_band, credit_band]) AS band, total_value AS value, value_decile = 1 AS is_top
    FROM customer_values LEFT JOIN customers USING (client_id)
)
SELECT attribute, band, count(*) AS customers, count(*) FILTER (is_top) AS top_decile_customers,
       sum(value) AS total_value, sum(value) FILTER (is_top) AS top_decile_value,
       top_decile_value / nullif(total_value, 0) AS top_decile_share
FROM banded GROUP BY attribute, band
