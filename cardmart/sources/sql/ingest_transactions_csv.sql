SELECT line_id, field[1]::BIGINT AS transaction_id, field[2]::TIMESTAMP AS transaction_ts,
       field[3]::BIGINT AS client_id, field[4]::BIGINT AS card_id,
       CASE WHEN regexp_full_match(replace(field[5], '$', ''), ' *[+-]?[0-9.]+([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(replace(field[5], '$', '')) AS DECIMAL(12, 2)) END AS amount,
       replace(field[6], ' Transaction', '') AS channel, field[7]::BIGINT AS merchant_id,
       field[8] AS merchant_city, field[9] AS merchant_state, field[11]::BIGINT AS mcc_code,
       field[12] AS error_category
FROM csv_lines
WHERE reason IS NULL
