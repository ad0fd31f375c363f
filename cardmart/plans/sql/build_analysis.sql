SELECT count(*) AS customers, (SELECT count(*) FROM trend) AS months,
       count(*) FILTER (value_decile = 1) AS top_decile_customers,
       round(sum(pct_of_total_value::DECIMAL(38, 3)) FILTER (value_decile = 1), 1)::DOUBLE
           AS top_decile_pct_of_value,
       sum(total_value) AS customer_total, (SELECT sum(amount) FROM facts) AS final_running_value
FROM customer_values
