SELECT card_id, count(*) AS txn_count,
       count(*) FILTER (date_key < acct_open_date) AS before_opening,
       count(*) FILTER (date_key > last_day(expiry_date)) AS after_expiry,
       count(*) FILTER (channel = 'Chip' AND NOT has_chip) AS chip_without_chip
FROM facts JOIN cards USING (card_id)
GROUP BY card_id
HAVING before_opening + after_expiry + chip_without_chip > 0
