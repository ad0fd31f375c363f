WITH compared AS (
    SELECT *, false AS delivered FROM facts WHERE date_key BETWEEN '2018-11-01' AND '2019-10-31'
    UNION ALL SELECT *, true FROM feed_facts),
traits AS (
    SELECT delivered, channel,
           coalesce((SELECT arg_min(mcc_group, high - low) FROM mcc_ranges WHERE mcc_code BETWEEN low AND high),
                    'Other') AS mcc_group,
           if(amount < 0, '-', '+') || length(floor(abs(amount))::BIGINT::VARCHAR) AS amount_digits,
           if(error_category IS NULL, 'clean', 'error') AS outcome
    FROM compared),
shares AS (
    SELECT *, (was + 0.5)::DOUBLE / sum(was + 0.5) OVER (PARTITION BY attribute) AS q,
           (now + 0.5)::DOUBLE / sum(now + 0.5) OVER (PARTITION BY attribute) AS p
    FROM (SELECT attribute, count(*) FILTER (NOT delivered) AS was, count(*) FILTER (delivered) AS now
          FROM traits UNPIVOT INCLUDE NULLS (member FOR attribute IN (channel, mcc_group, amount_digits, outcome))
          GROUP BY attribute, member))
SELECT attribute, sum(was)::BIGINT AS baseline_txns, sum(now)::BIGINT AS delivered_txns,
       count(*) FILTER (was = 0) AS new_members,
       if(baseline_txns > 0 AND delivered_txns > 0, round(sum((p - q) * ln(p / q)), 6), NULL) AS stability_index,
       coalesce(stability_index < 0.25, false) AS passed
FROM shares GROUP BY attribute
