SELECT
    card_id,
    count(*) FILTER (authorized_flag = 'Y') AS authorized_flag_sum,
    authorized_flag_sum / count(*) AS authorized_flag_mean,
    count(*) FILTER (category_1 = 'Y') AS category_1_sum,
    category_1_sum / count(*) AS category_1_mean,
    count(*) FILTER (category_2 = 1) AS category_2_1_sum,
    category_2_1_sum / count(*) AS category_2_1_mean,
    count(*) FILTER (category_2 = 2) AS category_2_2_sum,
    category_2_2_sum / count(*) AS category_2_2_mean,
    count(*) FILTER (category_2 = 3) AS category_2_3_sum,
    category_2_3_sum / count(*) AS category_2_3_mean,
    count(*) FILTER (category_2 = 4) AS category_2_4_sum,
    category_2_4_sum / count(*) AS category_2_4_mean,
    count(*) FILTER (category_2 = 5) AS category_2_5_sum,
    category_2_5_sum / count(*) AS category_2_5_mean,
    count(*) FILTER (category_3 = 'A') AS category_3_a_sum,
    category_3_a_sum / count(*) AS category_3_a_mean,
    count(*) FILTER (category_3 = 'B') AS category_3_b_sum,
    category_3_b_sum / count(*) AS category_3_b_mean,
    count(*) FILTER (category_3 = 'C') AS category_3_c_sum,
    category_3_c_sum / count(*) AS category_3_c_mean,
    count(DISTINCT city_id) AS city_id_nunique,
    count(DISTINCT state_id) AS state_id_nunique,
    count(DISTINCT subsector_id) AS subsector_id_nunique,
    count(DISTINCT merchant_category_id) AS merchant_category_id_nunique,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    coalesce(sum(month_lag), 0)::BIGINT AS month_lag_sum,
    avg(month_lag) AS month_lag_mean,
    min(month_lag) AS month_lag_min,
    max(month_lag) AS month_lag_max,
    stddev_samp(month_lag) AS month_lag_std,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum,
    avg(installments) AS installments_mean,
    min(installments) AS installments_min,
    max(installments) AS installments_max,
    stddev_samp(installments) AS installments_std,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    min(purchase_amount) AS purchase_amount_min,
    max(purchase_amount) AS purchase_amount_max,
    stddev_samp(purchase_amount) AS purchase_amount_std
FROM {{pool_transactions}}
GROUP BY card_id
