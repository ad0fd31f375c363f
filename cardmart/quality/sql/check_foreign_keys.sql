SELECT (SELECT count(*) FROM facts) AS fact_rows,
       count(*) FILTER (foreign_key = 'client_id') AS bad_customer_fk,
       count(*) FILTER (foreign_key = 'card_id') AS bad_card_fk,
       count(*) FILTER (foreign_key = 'mcc_code') AS bad_mcc_fk,
       count(*) FILTER (foreign_key = 'date_key') AS bad_date_fk, count(*) = 0 AS passed
FROM broken_keys
