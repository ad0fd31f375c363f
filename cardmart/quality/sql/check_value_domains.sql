WITH judged AS (
    SELECT table_name, column_name, value, CASE column_name
        WHEN 'date' THEN left(value, 10) BETWEEN '2010-01-01' AND '2019-10-31'
        WHEN 'amount' THEN value LIKE '$%'
        WHEN 'use_chip' THEN regexp_full_match(value, '(Swipe|Chip|Online) Transaction')
        WHEN 'current_age' THEN number BETWEEN 18 AND 101
        WHEN 'gender' THEN value IN ('Female', 'Male')
        WHEN 'credit_score' THEN number BETWEEN 480 AND 850
        WHEN 'card_type' THEN value IN ('Credit', 'Debit', 'Debit (Prepaid)')
        WHEN 'has_chip' THEN value IN ('YES', 'NO') END AS valid
    FROM raw_cells
    WHERE column_name IN ('date', 'amount', 'use_chip', 'current_age', 'gender', 'credit_score', 'card_type',
                          'has_chip')
)
SELECT table_name, column_name, count(*) AS checked_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (NOT valid) AS violations, violations = 0 AS passed
FROM judged GROUP BY table_name, column_name
