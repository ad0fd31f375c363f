WITH categorical AS (
    SELECT table_name, column_name, value AS raw_value FROM raw_cells
    WHERE column_name IN ('use_chip', 'errors', 'gender', 'card_brand', 'card_type', 'has_chip')
    UNION ALL SELECT 'fraud_labels', 'label', label FROM fraud_labels
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share,
       coalesce(raw_value LIKE '%,%', false) AS multi_valued,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, raw_value NULLS LAST) AS frequency_rank
FROM (SELECT *, count(*) AS row_count FROM categorical GROUP BY ALL)
