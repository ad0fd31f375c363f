SELECT *, joined_rows = source_rows AS passed
FROM (
    SELECT (SELECT count(*) FROM raw_transactions) AS source_rows,
           (SELECT count(*) FROM fraud_labels) AS label_rows,
           (SELECT count(*) FROM raw_transactions LEFT JOIN fraud_labels ON transaction_id = id) AS joined_rows,
           count(*) FILTER (entries > 1) AS repeated_ids, count(*) FILTER (opinions > 1) AS conflicting_ids,
           count(*) FILTER (transaction_id NOT IN (SELECT id FROM raw_transactions)) AS stray_ids
    FROM (SELECT transaction_id, count(*) AS entries, count(DISTINCT label IS NOT DISTINCT FROM 'Yes') AS opinions
          FROM fraud_labels GROUP BY transaction_id)
)
