SELECT * EXCLUDE (month_lag, purchase_amount) FROM {{dated_transactions}}
