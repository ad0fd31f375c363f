SELECT * EXCLUDE (cents, n), sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) / 100 AS moving_avg_3m
FROM (SELECT *, sum(monthly_value) OVER (in_time ROWS UNBOUNDED PRECEDING) AS running_value,
             sum((monthly_value * 100)::HUGEINT) OVER (in_time ROWS 2 PRECEDING) AS cents,
             count(monthly_value) OVER (in_time ROWS 2 PRECEDING) AS n
      FROM (SELECT age_band, left(date_key::VARCHAR, 7) AS year_month, sum(amount) AS monthly_value,
                   count(*) AS monthly_txns
            FROM wide GROUP BY age_band, left(date_key::VARCHAR, 7))
      WINDOW in_time AS (PARTITION BY age_band ORDER BY year_month NULLS LAST))
