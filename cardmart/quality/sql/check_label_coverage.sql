SELECT all_txns AS fact_rows, all_labelled AS labelled, all_fraud AS fraud_yes,
       (200000 * all_fraud + all_labelled) // nullif(2 * all_labelled, 0) / 1000 AS fraud_rate_pct,
       (200000 * all_labelled + all_txns) // nullif(2 * all_txns, 0) / 1000 AS coverage_pct,
       (200000 * all_fraud + all_txns) // nullif(2 * all_txns, 0) / 1000 AS diluted_rate_pct
FROM portfolio
