SELECT
    card_id,
    count(*) AS purchases,
    count(*) FILTER (authorized_flag = 1) AS authorized,
    count(DISTINCT merchant_id) AS merchants,
    coalesce(sum(purchase_amount), 0) AS amount_sum,
    avg(purchase_amount) AS amount_mean,
    min(purchase_amount) AS amount_min,
    max(purchase_amount) AS amount_max,
    var_samp(purchase_amount) AS amount_var,
    min(purchase_date) AS first_purchase,
    max(purchase_date) AS last_purchase
FROM {{unfilled_transactions}}
WHERE period = 'historical'
GROUP BY card_id
