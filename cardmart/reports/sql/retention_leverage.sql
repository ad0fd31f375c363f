WITH totals AS (
    SELECT total_value, row_number() OVER least_first AS k, sum(total_value) OVER least_first AS running
    FROM customer_values WHERE client_id IS NOT NULL AND total_value IS NOT NULL
    WINDOW least_first AS (ORDER BY total_value, client_id)
),
ends AS (
    SELECT (SELECT count(*) FROM totals) AS customers,
           (SELECT sum(total_value) FROM (FROM totals ORDER BY k DESC LIMIT 30)) AS top_value,
           (SELECT sum(total_value) FROM (FROM totals ORDER BY k LIMIT 300)) AS bottom_value
)
SELECT *, top_value / nullif(bottom_value, 0) AS leverage,
       (SELECT min(k) FROM totals WHERE running >= top_value) AS break_even_customers
FROM ends
