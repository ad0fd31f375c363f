SELECT * FROM trend
