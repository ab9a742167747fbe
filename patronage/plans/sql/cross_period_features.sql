WITH periods AS (SELECT * FROM {{card_date_profile}} JOIN {{card_spend_profile}} USING (period, card_id))
SELECT
    card_set,
    c.card_id,
    n.card_id_size + h.card_id_size AS card_id_total,
    n.card_id_size / nullif(h.card_id_size, 0) AS card_id_ratio,
    n.purchase_amount_sum + h.purchase_amount_sum AS purchase_amount_total,
    n.purchase_amount_mean + h.purchase_amount_mean AS purchase_amount_mean,
    n.purchase_amount_max + h.purchase_amount_max AS purchase_amount_max,
    n.purchase_amount_min + h.purchase_amount_min AS purchase_amount_min,
    n.purchase_amount_sum / nullif(h.purchase_amount_sum, 0) AS purchase_amount_ratio,
    n.month_diff_mean + h.month_diff_mean AS month_diff_mean,
    n.month_diff_mean / nullif(h.month_diff_mean, 0) AS month_diff_ratio,
    n.month_lag_mean + h.month_lag_mean AS month_lag_mean,
    n.month_lag_max::BIGINT + h.month_lag_max AS month_lag_max,
    n.month_lag_min::BIGINT + h.month_lag_min AS month_lag_min,
    n.category_1_mean + h.category_1_mean AS category_1_mean,
    n.category_1_sum + h.category_1_sum AS category_1_sum,
    n.installments_mean + h.installments_mean AS installments_mean,
    n.installments_sum + h.installments_sum AS installments_total,
    n.installments_sum / nullif(h.installments_sum, 0) AS installments_ratio,
    n.installments_max::BIGINT + h.installments_max AS installments_max,
    n.installments_min::BIGINT + h.installments_min AS installments_min,
    n.duration_mean + h.duration_mean AS duration_mean,
    n.duration_max + h.duration_max AS duration_max,
    n.duration_min + h.duration_min AS duration_min,
    n.amount_month_ratio_mean + h.amount_month_ratio_mean AS amount_month_ratio_mean,
    n.amount_month_ratio_min + h.amount_month_ratio_min AS amount_month_ratio_min,
    n.amount_month_ratio_max + h.amount_month_ratio_max AS amount_month_ratio_max
FROM {{all_cards}} c
LEFT JOIN periods h ON h.card_id = c.card_id AND h.period = 'historical'
LEFT JOIN periods n ON n.card_id = c.card_id AND n.period = 'new'
