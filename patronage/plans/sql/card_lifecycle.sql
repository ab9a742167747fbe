WITH periods AS (
    SELECT
        period, card_id, count(*) AS purchases,
        min(purchase_date)::DATE AS first_day, max(purchase_date)::DATE AS last_day
    FROM {{all_transactions}}
    GROUP BY period, card_id
)
SELECT
    card_set,
    c.card_id,
    (h.last_day - h.first_day)::INT AS purchase_date_diff,
    (n.last_day - n.first_day)::INT AS new_purchase_date_diff,
    (h.last_day - h.first_day) / h.purchases AS purchase_date_average,
    (n.last_day - n.first_day) / n.purchases AS new_purchase_date_average,
    (DATE '2018-05-01' - h.last_day)::INT AS purchase_date_diff_now,
    (DATE '2018-05-01' - n.last_day)::INT AS new_purchase_date_diff_now,
    (DATE '2018-05-01' - h.first_day)::INT AS purchase_date_diff_now_min,
    (DATE '2018-05-01' - n.first_day)::INT AS new_purchase_date_diff_now_min,
    (h.first_day - activation)::INT AS first_buy,
    (n.first_day - activation)::INT AS new_first_buy,
    (h.last_day - activation)::INT AS last_buy,
    (n.last_day - activation)::INT AS new_last_buy
FROM {{filled_cards}} c
LEFT JOIN periods h ON h.card_id = c.card_id AND h.period = 'historical'
LEFT JOIN periods n ON n.card_id = c.card_id AND n.period = 'new'
