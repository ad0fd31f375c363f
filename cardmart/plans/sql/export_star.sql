SELECT table_name, row_count,
       CASE table_name
           WHEN 'fact_transactions' THEN 'transaction_id,date_key,transaction_ts,client_id,card_id,mcc_code,'
               || 'amount,channel,merchant_id,merchant_city,merchant_state,error_category,is_fraud'
           WHEN 'dim_customer' THEN 'client_id,current_age,age_band,gender,yearly_income,income_band,'
               || 'total_debt,debt_to_income,credit_score,credit_band,num_credit_cards'
           WHEN 'dim_card' THEN 'card_id,client_id,card_brand,card_type,has_chip,num_cards_issued,'
               || 'credit_limit,expiry_date,acct_open_date,account_tenure_years'
           WHEN 'dim_mcc' THEN 'mcc_code,mcc_description,mcc_group'
           WHEN 'dim_date' THEN 'date_key,year,quarter,month_num,month_name,year_month,day_of_week,'
               || 'day_name,is_weekend'
           WHEN 'customer_value' THEN 'client_id,txn_count,total_value,avg_txn_value,last_txn_date,'
               || 'recency_days,value_decile,pct_of_total_value'
           ELSE 'year_month,monthly_value,monthly_txns,running_value,moving_avg_3m'
       END AS column_names,
       if(table_name = 'fact_transactions', 'zstd', 'snappy') AS codec, 0::BIGINT AS differing_rows
FROM model_sizes
