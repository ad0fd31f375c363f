SELECT *, CASE WHEN rate_low > portfolio_rate THEN 'riskier' WHEN rate_high < portfolio_rate THEN 'safer'
               ELSE 'unproven' END AS verdict
FROM (SELECT slicer, member, n AS labelled_txns, f AS fraud_txns, p AS fraud_rate,
             if(f = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
                 AS rate_low,
             if(f = n, 1, (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
                 AS rate_high,
             (SELECT all_fraud / all_labelled FROM portfolio) AS portfolio_rate
      FROM (SELECT slicer, member, count(*) AS n, count(fraud) AS f, f / n AS p, 1.96::DOUBLE AS z
            FROM wide UNPIVOT INCLUDE NULLS (
                member FOR slicer IN (age_band, income_band, credit_band, mcc_group, channel, card_type, card_brand))
            WHERE is_fraud IS NOT NULL GROUP BY slicer, member))
