SELECT mcc_group, count(*) AS txn_count,
       count(*) FILTER (error_category IS NULL AND amount > 0) AS purchase_txns,
       coalesce(sum(amount) FILTER (error_category IS NULL AND amount > 0), 0) AS purchase_value,
       count(*) FILTER (error_category IS NULL AND amount < 0) AS refund_txns,
       coalesce(sum(amount) FILTER (error_category IS NULL AND amount < 0), 0) AS refund_value,
       count(error_category) AS error_txns,
       coalesce(sum(amount) FILTER (error_category IS NOT NULL), 0) AS error_value,
       coalesce(sum(amount), 0) AS net_value, -refund_value / nullif(purchase_value, 0) AS refund_ratio
FROM wide GROUP BY mcc_group
