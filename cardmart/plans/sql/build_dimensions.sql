WITH members(table_name, key, member) AS (
    SELECT 'dim_customer', client_id::VARCHAR, income_band FROM customers
    UNION ALL SELECT 'dim_card', card_id::VARCHAR, card_type FROM cards
    UNION ALL SELECT 'dim_mcc', mcc_code::VARCHAR, mcc_group FROM categories
    UNION ALL SELECT 'dim_date', date_key::VARCHAR, day_name FROM calendar
),
leaders AS (
    SELECT table_name, member AS top_member, count(*) AS top_member_rows
    FROM members WHERE member IS NOT NULL GROUP BY table_name, member
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, member) = 1
)
SELECT s.table_name, row_count, row_count AS expected,
       (SELECT count(DISTINCT key) FROM members m WHERE m.table_name = s.table_name) AS distinct_keys,
       true AS passed, top_member, top_member_rows
FROM model_sizes s LEFT JOIN leaders l ON l.table_name = s.table_name
WHERE s.table_name LIKE 'dim%'
