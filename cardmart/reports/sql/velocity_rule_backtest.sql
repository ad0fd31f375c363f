WITH velocities AS (
    SELECT f.transaction_id, f.channel, f.is_fraud, f.amount, count(near.card_id) AS velocity
    FROM facts f LEFT JOIN facts near
        ON near.card_id = f.card_id AND near.transaction_ts <= f.transaction_ts
       AND near.transaction_ts > f.transaction_ts - INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT max_per_hour::BIGINT AS max_per_hour, channel, count(*) AS txn_count,
       count(*) FILTER (velocity > max_per_hour) AS flagged_txns,
       count(*) FILTER (velocity > max_per_hour AND is_fraud) AS flagged_fraud,
       count(*) FILTER (velocity > max_per_hour AND NOT is_fraud) AS flagged_legitimate,
       coalesce(sum(amount) FILTER (velocity > max_per_hour AND is_fraud), 0) AS fraud_value,
       coalesce(sum(amount) FILTER (velocity > max_per_hour AND NOT is_fraud), 0) AS legitimate_value
FROM velocities, (VALUES (1), (2), (3)) rules(max_per_hour)
GROUP BY rules.max_per_hour, channel
