SELECT c.id AS card_id, c.client_id AS owner_id, u.id IS NULL AS owner_missing, count(t.id) AS txn_count,
       count(*) FILTER (t.client_id != c.client_id) AS foreign_txns,
       count(DISTINCT t.client_id) FILTER (t.client_id != c.client_id) AS foreign_clients
FROM raw_cards c LEFT JOIN raw_users u ON u.id = c.client_id LEFT JOIN raw_transactions t ON t.card_id = c.id
GROUP BY c.id, c.client_id, u.id
HAVING u.id IS NULL OR foreign_txns > 0
