WITH victims AS (
    SELECT client_id, own_decile, min(date_key) AS first_fraud
    FROM wide WHERE is_fraud AND client_id IS NOT NULL AND year IS NOT NULL GROUP BY client_id, own_decile
    HAVING first_fraud BETWEEN DATE '2010-01-01' + 90 AND DATE '2019-10-31' - 90)
SELECT own_decile AS value_decile, count(DISTINCT v.client_id) AS customers,
       count(DISTINCT v.client_id) - count(DISTINCT v.client_id) FILTER (date_key > first_fraud) AS silent_customers,
       coalesce(sum(amount) FILTER (date_key < first_fraud), 0) AS value_before,
       coalesce(sum(amount) FILTER (date_key > first_fraud), 0) AS value_after,
       value_after::DOUBLE / nullif(value_before, 0)::DOUBLE AS value_kept
FROM victims v
LEFT JOIN facts f ON f.client_id = v.client_id AND f.is_fraud IS NOT TRUE AND abs(f.date_key - first_fraud) <= 90
GROUP BY own_decile
