SELECT latest.* EXCLUDE (scope), trend.monthly_value AS previous_value,
       latest.monthly_value IS DISTINCT FROM trend.monthly_value
           OR latest.monthly_txns IS DISTINCT FROM trend.monthly_txns AS restated
FROM scoped_trends latest LEFT JOIN trend ON trend.year_month IS NOT DISTINCT FROM latest.year_month
WHERE latest.scope = 'current'
