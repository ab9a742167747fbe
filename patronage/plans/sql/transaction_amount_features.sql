SELECT
    period, card_id, purchase_date, month_lag, purchase_amount,
    (floor((DATE '2018-05-01' - purchase_date::DATE) / 30) + month_lag)::INT AS month_diff,
    purchase_amount * month_diff AS duration,
    purchase_amount / nullif(month_diff, 0) AS amount_month_ratio
FROM {{unfilled_transactions}}
