WITH aged AS (
    SELECT
        *,
        (floor((DATE '2018-05-01' - purchase_date::DATE) / 30) + month_lag)::INT AS month_diff,
        purchase_amount * month_diff AS duration,
        purchase_amount / nullif(month_diff, 0) AS amount_month_ratio
    FROM {{clean_transactions}}
), purchases AS (
    SELECT
        *,
        duration - avg(duration) OVER card AS duration_centred,
        amount_month_ratio - avg(amount_month_ratio) OVER card AS amount_month_ratio_centred,
        price - avg(price) OVER card AS price_centred
    FROM aged
    WINDOW card AS (PARTITION BY period, card_id)
)
SELECT
    period,
    card_id,
    coalesce(sum(authorized_flag), 0)::BIGINT AS authorized_flag_sum,
    avg(authorized_flag) AS authorized_flag_mean,
    coalesce(sum(category_1), 0)::BIGINT AS category_1_sum,
    avg(category_1) AS category_1_mean,
    count(*) AS card_id_size,
    count(DISTINCT city_id) AS city_id_nunique,
    count(DISTINCT state_id) AS state_id_nunique,
    count(DISTINCT subsector_id) AS subsector_id_nunique,
    count(DISTINCT merchant_category_id) AS merchant_category_id_nunique,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    coalesce(sum(month_lag), 0)::BIGINT AS month_lag_sum,
    avg(month_lag) AS month_lag_mean,
    min(month_lag) AS month_lag_min,
    max(month_lag) AS month_lag_max,
    var_samp(month_lag) AS month_lag_var,
    avg(duration) AS duration_mean,
    min(duration) AS duration_min,
    max(duration) AS duration_max,
    var_samp(duration) AS duration_var,
    CASE WHEN count(duration) < 3 THEN NULL
        WHEN min(duration) = max(duration) THEN 0
        ELSE sum(pow(duration_centred, 3)) / pow(stddev_samp(duration), 3)
            * count(duration) / (count(duration) - 1) / (count(duration) - 2)
    END AS duration_skew,
    avg(amount_month_ratio) AS amount_month_ratio_mean,
    min(amount_month_ratio) AS amount_month_ratio_min,
    max(amount_month_ratio) AS amount_month_ratio_max,
    var_samp(amount_month_ratio) AS amount_month_ratio_var,
    CASE WHEN count(amount_month_ratio) < 3 THEN NULL
        WHEN min(amount_month_ratio) = max(amount_month_ratio) THEN 0
        ELSE sum(pow(amount_month_ratio_centred, 3)) / pow(stddev_samp(amount_month_ratio), 3)
            * count(amount_month_ratio) / (count(amount_month_ratio) - 1) / (count(amount_month_ratio) - 2)
    END AS amount_month_ratio_skew,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum,
    avg(installments) AS installments_mean,
    min(installments) AS installments_min,
    max(installments) AS installments_max,
    var_samp(installments) AS installments_var,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    min(purchase_amount) AS purchase_amount_min,
    max(purchase_amount) AS purchase_amount_max,
    var_samp(purchase_amount) AS purchase_amount_var,
    coalesce(sum(price), 0) AS price_sum,
    avg(price) AS price_mean,
    min(price) AS price_min,
    max(price) AS price_max,
    var_samp(price) AS price_var,
    CASE WHEN count(price) < 3 THEN NULL
        WHEN min(price) = max(price) THEN 0
        ELSE sum(pow(price_centred, 3)) / pow(stddev_samp(price), 3)
            * count(price) / (count(price) - 1) / (count(price) - 2)
    END AS price_skew
FROM purchases
GROUP BY period, card_id
