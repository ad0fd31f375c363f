WITH cells AS (
    SELECT age_band, income_band, sum(amount) AS value,
           (SELECT any_value(below) FROM bands WHERE band = income_band) AS below
    FROM wide GROUP BY age_band, income_band
)
SELECT age_band, sum(value) FILTER (income_band = '<$30K') AS under_30k,
       sum(value) FILTER (income_band = '$30-50K') AS from_30k,
       sum(value) FILTER (income_band = '$50-75K') AS from_50k,
       sum(value) FILTER (income_band = '$75-100K') AS from_75k,
       sum(value) FILTER (income_band = '$100K+') AS from_100k, sum(value) AS total_value,
       first(income_band ORDER BY value DESC, below NULLS LAST) FILTER (value IS NOT NULL) AS top_income_band
FROM cells GROUP BY age_band
