WITH years AS (
    SELECT client_id,
           coalesce(sum(amount) FILTER (date_key BETWEEN '2018-11-01' AND '2019-10-31'), 0) AS last_year_value,
           coalesce(sum(amount) FILTER (date_key BETWEEN '2017-11-01' AND '2018-10-31'), 0) AS prior_year_value
    FROM facts GROUP BY client_id
)
SELECT client_id, value_rank, total_value, recency_days, age_band, income_band, last_year_value, prior_year_value,
       last_year_value - prior_year_value AS value_change
FROM customer_values JOIN customers USING (client_id) JOIN years USING (client_id)
WHERE value_decile = 1
