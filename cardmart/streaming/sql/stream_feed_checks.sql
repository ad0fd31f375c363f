SELECT date_trunc('hour', t.sent_at) AS hour_start, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (t.sent_at > t.transaction_ts + INTERVAL 24 HOUR) AS late_messages,
       count(DISTINCT message_id) FILTER (t.amount IS NULL) AS bad_amounts,
       count(DISTINCT message_id) FILTER (u.id IS NULL) AS bad_customer_fk,
       count(DISTINCT message_id) FILTER (c.id IS NULL) AS bad_card_fk,
       count(DISTINCT message_id) FILTER (m.mcc_code IS NULL) AS bad_mcc_fk
FROM transaction_versions t
LEFT JOIN raw_users u ON u.id = t.client_id
LEFT JOIN raw_cards c ON c.id = t.card_id
LEFT JOIN mcc_codes m ON m.mcc_code = t.mcc_code
WHERE message_id IS NOT NULL
GROUP BY ALL
