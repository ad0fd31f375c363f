SELECT d.*, (SELECT count(*) FROM facts f WHERE f.date_key = d.date_key) AS txn_count FROM calendar d
