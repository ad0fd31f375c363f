WITH merged AS (
    SELECT * EXCLUDE (message_id) FROM customer_versions
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY message_id DESC NULLS LAST) = 1
)
SELECT *, CASE WHEN client_id NOT IN (SELECT id FROM raw_users) THEN 'inserted'
               WHEN client_id IN (SELECT client_id FROM (FROM merged EXCEPT FROM customers)) THEN 'updated'
               ELSE 'unchanged' END AS change_type
FROM merged
