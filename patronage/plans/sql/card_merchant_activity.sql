WITH pairs AS (SELECT card_id, merchants.* FROM {{all_transactions}} JOIN merchants USING (merchant_id))
SELECT
    c.card_id,
    target,
    round_even(avg(active_months_lag3), 0)::INT AS active_months_lag3,
    round_even(avg(active_months_lag6), 0)::INT AS active_months_lag6,
    round_even(avg(active_months_lag12), 0)::INT AS active_months_lag12,
    (
        SELECT most_recent_sales_range FROM pairs
        WHERE card_id = c.card_id AND most_recent_sales_range IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS most_recent_sales_range,
    (
        SELECT most_recent_purchases_range FROM pairs
        WHERE card_id = c.card_id AND most_recent_purchases_range IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS most_recent_purchases_range
FROM train_cards c
LEFT JOIN pairs p ON p.card_id = c.card_id
GROUP BY c.card_id, target
