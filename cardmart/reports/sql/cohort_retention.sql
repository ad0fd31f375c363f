WITH dated AS (SELECT * FROM wide WHERE client_id IS NOT NULL AND year IS NOT NULL),
members AS (SELECT client_id, min(year) AS cohort_year FROM dated GROUP BY client_id),
cohorts AS (SELECT cohort_year, count(*) AS size FROM members GROUP BY cohort_year)
SELECT cohort_year, year, count(DISTINCT client_id) AS customers, sum(amount) AS total_value,
       count(DISTINCT client_id) / size AS retention
FROM dated JOIN members USING (client_id) JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, year, size
