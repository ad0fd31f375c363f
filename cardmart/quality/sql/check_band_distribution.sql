WITH defined AS (SELECT attribute, band FROM bands UNION SELECT 'mcc_group', mcc_group FROM mcc_ranges
                 UNION SELECT 'mcc_group', 'Other'),
assigned(attribute, band, defaulted) AS (
    SELECT 'age_band', age_band, current_age IS NULL FROM customers
    UNION ALL SELECT 'income_band', income_band, yearly_income IS NULL FROM customers
    UNION ALL SELECT 'credit_band', credit_band, credit_score IS NULL FROM customers
    UNION ALL SELECT 'mcc_group', mcc_group, false FROM categories
)
SELECT *, members / nullif(sum(members) OVER (PARTITION BY attribute), 0) AS share,
       row_number() OVER (PARTITION BY attribute ORDER BY members DESC, band) AS size_rank,
       members = 0 OR share > 0.9 AS suspicious
FROM (SELECT attribute, band, count(defaulted) AS members, count(*) FILTER (defaulted) AS null_inputs
      FROM defined LEFT JOIN assigned USING (attribute, band) GROUP BY ALL)
