-- The model in plain SQL, shared by the statements that check the jobs. Rounded quotients are worked out in
-- whole numbers, as (2n + d) // 2d, so that no floating-point error moves a half.
WITH
money AS (
    SELECT text,
           CASE WHEN regexp_full_match(replace(text, '$', ''), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(replace(text, '$', '')) AS DECIMAL(12, 2)) END AS value
    FROM (SELECT amount AS text FROM raw_transactions
          UNION SELECT amount FROM transaction_feed
          UNION SELECT unnest([yearly_income, total_debt]) FROM raw_users
          UNION SELECT unnest([yearly_income, total_debt]) FROM user_feed
          UNION SELECT credit_limit FROM raw_cards
          UNION SELECT credit_limit FROM card_feed)
),
months AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '(0?[1-9]|1[0-2])/[0-9]{4}') AND text NOT LIKE '%/0000'
                THEN make_date(split_part(text, '/', 2)::INT, split_part(text, '/', 1)::INT, 1) END AS value
    FROM (SELECT unnest([expires, acct_open_date]) AS text FROM raw_cards
          UNION SELECT unnest([expires, acct_open_date]) FROM card_feed)
),
-- Each band with the bound that its values are below. The last band has none, and also takes nulls.
bands(attribute, below, band) AS (
    VALUES ('age_band', 25, '18-24'), ('age_band', 35, '25-34'), ('age_band', 45, '35-44'),
           ('age_band', 55, '45-54'), ('age_band', 65, '55-64'), ('age_band', NULL, '65+'),
           ('income_band', 30000, '<$30K'), ('income_band', 50000, '$30-50K'), ('income_band', 75000, '$50-75K'),
           ('income_band', 100000, '$75-100K'), ('income_band', NULL, '$100K+'),
           ('credit_band', 580, 'Poor (<580)'), ('credit_band', 670, 'Fair (580-669)'),
           ('credit_band', 740, 'Good (670-739)'), ('credit_band', 800, 'Very Good (740-799)'),
           ('credit_band', NULL, 'Excellent (800+)')
),
-- The code ranges of the merchant groups. Where ranges overlap, the narrowest decides.
mcc_ranges(low, high, mcc_group) AS (
    VALUES (3000, 3999, 'Industrial & Manufacturing'), (3722, 3722, 'Transport & Travel'),
           (3771, 3771, 'Transport & Travel'), (3775, 3775, 'Transport & Travel'),
           (4000, 4799, 'Transport & Travel'), (4800, 4999, 'Utilities & Telecom'),
           (5000, 5499, 'Retail & Grocery'), (5500, 5599, 'Automotive'), (5600, 5699, 'Clothing'),
           (5700, 5999, 'Specialty Retail'), (5812, 5814, 'Dining'), (6000, 6299, 'Financial Services'),
           (7000, 7299, 'Personal Services'), (7300, 7999, 'Business & Entertainment'),
           (8000, 8999, 'Health & Professional')
),
-- Every version of every transaction. Those of the extract have no message_id.
transaction_versions AS (
    SELECT t.id AS transaction_id, t.date::DATE AS date_key, t.date AS transaction_ts, t.client_id, t.card_id,
           t.mcc AS mcc_code, money.value AS amount, replace(t.use_chip, ' Transaction', '') AS channel,
           t.merchant_id, t.merchant_city, t.merchant_state, t.errors AS error_category,
           t.message_id, t.sent_at, t.use_chip
    FROM (SELECT * FROM raw_transactions UNION ALL BY NAME SELECT * FROM transaction_feed) t
    LEFT JOIN money ON money.text = t.amount
),
current_transactions AS (
    SELECT * FROM transaction_versions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC NULLS LAST) = 1
),
verdicts AS (
    SELECT transaction_id, label IS NOT DISTINCT FROM 'Yes' AS is_fraud FROM fraud_labels
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entry_no DESC) = 1
),
feed_verdicts AS (
    SELECT transaction_id, label IS NOT DISTINCT FROM 'Yes' AS is_fraud, message_id FROM label_feed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC) = 1
),
facts AS (
    SELECT t.* EXCLUDE (message_id, sent_at, use_chip), v.is_fraud
    FROM transaction_versions t LEFT JOIN verdicts v ON v.transaction_id = t.transaction_id
    WHERE t.message_id IS NULL
),
feed_facts AS (
    SELECT t.* EXCLUDE (message_id, sent_at, use_chip), v.is_fraud
    FROM current_transactions t LEFT JOIN feed_verdicts v ON v.transaction_id = t.transaction_id
    WHERE t.message_id IS NOT NULL
),
customer_versions AS (
    SELECT u.id AS client_id, u.current_age,
           (SELECT first(band ORDER BY below NULLS LAST) FROM bands
            WHERE attribute = 'age_band' AND (u.current_age < below OR below IS NULL)) AS age_band,
           u.gender, income.value AS yearly_income,
           (SELECT first(band ORDER BY below NULLS LAST) FROM bands
            WHERE attribute = 'income_band' AND (income.value < below OR below IS NULL)) AS income_band,
           debt.value AS total_debt,
           sign(debt.value) * sign(income.value)
               * ((200 * abs(debt.value * 100)::HUGEINT + abs(income.value * 100)::HUGEINT)
                  // nullif(2 * abs(income.value * 100)::HUGEINT, 0)) / 100 AS debt_to_income,
           u.credit_score,
           (SELECT first(band ORDER BY below NULLS LAST) FROM bands
            WHERE attribute = 'credit_band' AND (u.credit_score < below OR below IS NULL)) AS credit_band,
           u.num_credit_cards, u.message_id
    FROM (SELECT * FROM raw_users UNION ALL BY NAME SELECT * FROM user_feed) u
    LEFT JOIN money income ON income.text = u.yearly_income
    LEFT JOIN money debt ON debt.text = u.total_debt
),
customers AS (SELECT * EXCLUDE (message_id) FROM customer_versions WHERE message_id IS NULL),
card_versions AS (
    SELECT c.id AS card_id, c.client_id, c.card_brand, c.card_type, c.has_chip = 'YES' AS has_chip,
           c.num_cards_issued, money.value AS credit_limit, expiry.value AS expiry_date,
           opened.value AS acct_open_date,
           round((DATE '2019-10-31' - opened.value) * 40 / 1461) / 10 AS account_tenure_years, c.message_id
    FROM (SELECT * FROM raw_cards UNION ALL BY NAME SELECT * FROM card_feed) c
    LEFT JOIN money ON money.text = c.credit_limit
    LEFT JOIN months expiry ON expiry.text = c.expires
    LEFT JOIN months opened ON opened.text = c.acct_open_date
),
cards AS (SELECT * EXCLUDE (message_id) FROM card_versions WHERE message_id IS NULL),
current_cards AS (
    SELECT * EXCLUDE (message_id) FROM card_versions
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY message_id DESC NULLS LAST) = 1
),
categories AS (
    SELECT mcc_code, mcc_description,
           coalesce((SELECT arg_min(mcc_group, high - low) FROM mcc_ranges WHERE mcc_code BETWEEN low AND high),
                    'Other') AS mcc_group
    FROM mcc_codes
),
calendar AS (
    SELECT date_key, year(date_key) AS year, quarter(date_key) AS quarter, month(date_key) AS month_num,
           left(monthname(date_key), 3) AS month_name, left(date_key::VARCHAR, 7) AS year_month,
           isodow(date_key) % 7 AS day_of_week, left(dayname(date_key), 3) AS day_name,
           isodow(date_key) > 5 AS is_weekend
    FROM (SELECT DATE '2010-01-01' + n::INT AS date_key FROM range(3591) days(n))
),
-- The analysis tables are stated once for two scopes: the extract, and the extract with the feed merged in.
scoped_transactions AS (
    SELECT 'extract' AS scope, DATE '2019-10-31' AS snapshot, client_id, date_key, amount
    FROM transaction_versions WHERE message_id IS NULL
    UNION ALL
    SELECT 'current', DATE '2019-11-30', client_id, date_key, amount FROM current_transactions
),
scoped_values AS (
    SELECT scope, client_id, txn_count, total_value,
           sign(cents) * ((2 * abs(cents) + priced) // nullif(2 * priced, 0)) / 100 AS avg_txn_value,
           last_txn_date, snapshot - last_txn_date AS recency_days, ntile(10) OVER best_first AS value_decile,
           sign(cents) * sign(all_cents)
               * ((200000 * abs(cents) + abs(all_cents)) // nullif(2 * abs(all_cents), 0)) / 1000
               AS pct_of_total_value,
           row_number() OVER best_first AS value_rank
    FROM (SELECT *, (total_value * 100)::HUGEINT AS cents,
                 sum((total_value * 100)::HUGEINT) OVER (PARTITION BY scope) AS all_cents
          FROM (SELECT scope, snapshot, client_id, count(*) AS txn_count, sum(amount) AS total_value,
                       count(amount) AS priced, max(date_key) AS last_txn_date
                FROM scoped_transactions GROUP BY ALL))
    WINDOW best_first AS (PARTITION BY scope ORDER BY total_value DESC NULLS LAST, client_id NULLS LAST)
),
customer_values AS (SELECT * EXCLUDE (scope) FROM scoped_values WHERE scope = 'extract'),
scoped_trends AS (
    SELECT * EXCLUDE (cents, n), sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)) / 100 AS moving_avg_3m
    FROM (SELECT *, sum(monthly_value) OVER (in_time ROWS UNBOUNDED PRECEDING) AS running_value,
                 sum((monthly_value * 100)::HUGEINT) OVER (in_time ROWS 2 PRECEDING) AS cents,
                 count(monthly_value) OVER (in_time ROWS 2 PRECEDING) AS n
          FROM (SELECT scope, left(date_key::VARCHAR, 7) AS year_month, sum(amount) AS monthly_value,
                       count(*) AS monthly_txns
                FROM scoped_transactions GROUP BY ALL)
          WINDOW in_time AS (PARTITION BY scope ORDER BY year_month NULLS LAST))
),
trend AS (SELECT * EXCLUDE (scope) FROM scoped_trends WHERE scope = 'extract'),
-- Every fact with all its attributes. own_decile is that of its client_id, known or not.
wide AS (
    SELECT f.*, c.current_age, c.age_band, c.income_band, c.credit_band, v.value_decile AS own_decile,
           CASE WHEN c.client_id IS NOT NULL THEN v.value_decile END AS value_decile,
           k.card_brand, k.card_type, m.mcc_group, d.* EXCLUDE (date_key),
           CASE WHEN f.is_fraud THEN 1 END AS fraud, CASE WHEN f.is_fraud THEN f.amount END AS fraud_amount
    FROM facts f
    LEFT JOIN customers c ON c.client_id = f.client_id
    LEFT JOIN customer_values v ON v.client_id IS NOT DISTINCT FROM f.client_id
    LEFT JOIN cards k ON k.card_id = f.card_id
    LEFT JOIN categories m ON m.mcc_code = f.mcc_code
    LEFT JOIN calendar d ON d.date_key = f.date_key
),
portfolio AS (
    SELECT nullif(sum(amount), 0) AS all_value, nullif(sum(fraud_amount), 0) AS all_exposure,
           count(*) AS all_txns, count(is_fraud) AS all_labelled, count(fraud) AS all_fraud,
           nullif(count(fraud), 0) / count(is_fraud) AS portfolio_rate
    FROM wide
),
broken_keys AS (
    SELECT 'client_id' AS foreign_key, client_id::VARCHAR AS key_value, amount, transaction_id
    FROM facts ANTI JOIN customers USING (client_id)
    UNION ALL SELECT 'card_id', card_id::VARCHAR, amount, transaction_id FROM facts ANTI JOIN cards USING (card_id)
    UNION ALL SELECT 'mcc_code', mcc_code::VARCHAR, amount, transaction_id
    FROM facts ANTI JOIN categories USING (mcc_code)
    UNION ALL SELECT 'date_key', date_key::VARCHAR, amount, transaction_id
    FROM facts ANTI JOIN calendar USING (date_key)
),
model_sizes(table_name, row_count) AS (
    SELECT 'fact_transactions', count(*) FROM facts
    UNION ALL SELECT 'dim_customer', count(*) FROM customers
    UNION ALL SELECT 'dim_card', count(*) FROM cards
    UNION ALL SELECT 'dim_mcc', count(*) FROM categories
    UNION ALL SELECT 'dim_date', count(*) FROM calendar
    UNION ALL SELECT 'customer_value', count(*) FROM customer_values
    UNION ALL SELECT 'monthly_trend', count(*) FROM trend
),
-- Every raw value as text, and as a number where it is one.
raw_cells AS (
    SELECT *, CASE WHEN column_name IN ('id', 'client_id', 'card_id', 'merchant_id', 'mcc', 'current_age',
                                        'retirement_age', 'birth_year', 'birth_month', 'credit_score',
                                        'num_credit_cards', 'num_cards_issued', 'year_pin_last_changed')
                   THEN value::BIGINT END AS number
    FROM (SELECT 'raw_transactions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions)
              UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
          UNION ALL SELECT 'raw_users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users)
              UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
          UNION ALL SELECT 'raw_cards', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_cards)
              UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
),
-- The lines of the CSV export that are records, cut into fields and judged.
csv_fields AS (
    SELECT *, list_transform(
                  regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                  lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS field
    FROM transaction_lines
    WHERE line_text NOT IN
        ('', 'id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors')
),
csv_lines AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
        WHEN len(field) != 12 THEN 'field_count'
        WHEN field[1] IS NULL THEN 'missing_id'
        WHEN len(list_filter([field[1], field[3], field[4], field[7], field[11]],
                             lambda f: f IS NOT NULL
                                 AND (NOT regexp_full_match(f, '-?[0-9]+') OR TRY_CAST(f AS BIGINT) IS NULL))) > 0
          OR field[2] LIKE '0000%'
          OR field[2] IS DISTINCT FROM left(TRY_CAST(field[2] AS TIMESTAMP)::VARCHAR, 19) THEN 'bad_value'
        END AS reason
    FROM csv_fields
)
