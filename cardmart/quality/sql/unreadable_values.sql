WITH texts(table_name, row_id, column_name, raw_text) AS (
    SELECT 'raw_transactions', id, 'amount', amount FROM raw_transactions
    UNION ALL SELECT 'raw_users', id, 'yearly_income', yearly_income FROM raw_users
    UNION ALL SELECT 'raw_users', id, 'total_debt', total_debt FROM raw_users
    UNION ALL SELECT 'raw_cards', id, 'credit_limit', credit_limit FROM raw_cards
    UNION ALL SELECT 'raw_cards', id, 'expires', expires FROM raw_cards
    UNION ALL SELECT 'raw_cards', id, 'acct_open_date', acct_open_date FROM raw_cards
)
SELECT texts.*
FROM texts LEFT JOIN money ON money.text = raw_text LEFT JOIN months ON months.text = raw_text
WHERE raw_text IS NOT NULL
  AND if(column_name IN ('expires', 'acct_open_date'), months.value IS NULL, money.value IS NULL)
