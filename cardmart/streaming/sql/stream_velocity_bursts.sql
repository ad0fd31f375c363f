WITH marked AS (
    SELECT *, transaction_ts > lag(transaction_ts) OVER (PARTITION BY card_id ORDER BY transaction_ts)
                  + INTERVAL 30 MINUTE AS starts_anew
    FROM current_transactions WHERE message_id IS NOT NULL AND card_id IS NOT NULL AND transaction_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY card_id ORDER BY transaction_ts) AS burst FROM marked
)
SELECT card_id, min(transaction_ts) AS burst_start, max(transaction_ts) AS burst_end, count(*) AS txn_count,
       count(*) FILTER (use_chip = 'Online Transaction') AS online_txns, sum(amount) AS total_value
FROM numbered GROUP BY card_id, burst HAVING count(*) >= 3
