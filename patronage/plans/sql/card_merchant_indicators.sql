WITH pairs AS {{filled_merchant_pairs}}
SELECT * FROM {{indicators_of_pairs}}
