WITH records AS (
    SELECT *, max(sent_at) OVER in_order AS latest_sent,
           [age_band, income_band, credit_band]
               IS DISTINCT FROM lag([age_band, income_band, credit_band]) OVER in_order AS opens
    FROM (SELECT DISTINCT client_id, message_id, sent_at, age_band, income_band, credit_band
          FROM customer_versions LEFT JOIN (SELECT message_id, sent_at FROM user_feed) USING (message_id))
    WINDOW in_order AS (PARTITION BY client_id ORDER BY message_id NULLS FIRST)
),
versions AS (
    SELECT client_id, row_number() OVER in_order AS version, age_band, income_band, credit_band,
           CASE WHEN row_number() OVER in_order > 1 THEN latest_sent END AS valid_from,
           lead(latest_sent) OVER in_order AS valid_to
    FROM records WHERE opens
    WINDOW in_order AS (PARTITION BY client_id ORDER BY message_id NULLS FIRST)
)
SELECT v.*, count(t.transaction_id) AS txn_count, sum(t.amount) AS total_value
FROM versions v
LEFT JOIN current_transactions t
    ON t.client_id = v.client_id AND t.transaction_ts >= coalesce(v.valid_from, '-infinity')
                                 AND t.transaction_ts < coalesce(v.valid_to, 'infinity')
GROUP BY ALL
