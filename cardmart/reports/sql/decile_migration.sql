WITH years AS (
    SELECT year, client_id, sum(amount) AS value,
           ntile(10) OVER (PARTITION BY year ORDER BY sum(amount) DESC, client_id) AS decile
    FROM wide WHERE client_id IS NOT NULL AND amount IS NOT NULL AND year IS NOT NULL GROUP BY year, client_id
)
SELECT coalesce(a.year, b.year - 1) AS from_year, coalesce(a.decile, 0) AS from_decile,
       coalesce(b.decile, 0) AS to_decile, count(*) AS customers, coalesce(sum(a.value), 0) AS from_value,
       coalesce(sum(b.value), 0) AS to_value
FROM years a FULL JOIN years b ON b.client_id = a.client_id AND b.year = a.year + 1
WHERE from_year BETWEEN 2010 AND 2018
GROUP BY ALL
