WITH periods AS (
    SELECT income_band, year, months, sum(amount) AS value, count(DISTINCT client_id) AS customers,
           count(*) / nullif(count(DISTINCT client_id), 0) AS frequency, sum(amount)::DOUBLE / count(*) AS size
    FROM wide JOIN (VALUES (10), (12)) spans(months) ON coalesce(month_num, 12) <= months GROUP BY ALL)
SELECT a.income_band, a.year, a.year = 2019 AS partial_year, a.value AS total_value, a.customers AS active_customers,
       a.value::DOUBLE / nullif(b.value, 0)::DOUBLE AS value_growth,
       a.customers / nullif(b.customers, 0) AS customer_growth, a.frequency / b.frequency AS frequency_growth,
       a.size / nullif(b.size, 0) AS size_growth
FROM periods a
LEFT JOIN periods b ON b.income_band IS NOT DISTINCT FROM a.income_band AND b.year = a.year - 1
                   AND b.months = CASE WHEN a.year = 2019 THEN 10 ELSE 12 END
WHERE a.months = 12
