WITH members AS (
    SELECT slicer, member, sum(amount) AS value, sum(fraud_amount) AS exposure,
           count(is_fraud) AS labelled, nullif(count(fraud), 0) / count(is_fraud) AS rate
    FROM wide UNPIVOT INCLUDE NULLS
         (member FOR slicer IN (age_band, income_band, credit_band, mcc_group, channel, card_type, card_brand))
    GROUP BY slicer, member
)
SELECT slicer,
       first(member ORDER BY value DESC, member NULLS LAST) FILTER (value IS NOT NULL) AS value_leader,
       max(value) / any_value(all_value) AS value_share,
       first(member ORDER BY exposure DESC, member NULLS LAST) FILTER (exposure IS NOT NULL) AS exposure_leader,
       max(exposure) / any_value(all_exposure) AS exposure_share,
       first(member ORDER BY rate DESC, member NULLS LAST) FILTER (rate IS NOT NULL) AS risk_leader,
       max(rate) / any_value(portfolio_rate) AS fraud_lift,
       first(labelled ORDER BY rate DESC, member NULLS LAST) FILTER (rate IS NOT NULL) AS labelled_txns
FROM members, portfolio
GROUP BY slicer
