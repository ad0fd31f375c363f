WITH marks AS (SELECT date_key FROM facts SEMI JOIN calendar USING (date_key)
               UNION SELECT DATE '2009-12-31' UNION SELECT DATE '2019-11-01')
SELECT date_key + 1 AS gap_start, following - 1 AS gap_end, following - date_key - 1 AS gap_days
FROM (SELECT date_key, lead(date_key) OVER (ORDER BY date_key) AS following FROM marks)
WHERE following - date_key > 1
