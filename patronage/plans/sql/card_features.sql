WITH cards AS {{filled_cards}},
encoded AS (
    SELECT
        card_set, card_id, target, rare_datapoints,
        (SELECT avg(rare_datapoints) FROM cards WHERE feature_1 = c.feature_1) AS feature_1,
        (SELECT avg(rare_datapoints) FROM cards WHERE feature_2 = c.feature_2) AS feature_2,
        (SELECT avg(rare_datapoints) FROM cards WHERE feature_3 = c.feature_3) AS feature_3,
        quarter(activation)::INT AS quarter_first_active_month,
        (DATE '2018-05-01' - activation)::INT AS first_active_month_diff_from_today
    FROM cards c
)
SELECT
    *,
    first_active_month_diff_from_today * feature_1 AS cat_time_feature1,
    first_active_month_diff_from_today * feature_2 AS cat_time_feature2,
    first_active_month_diff_from_today * feature_3 AS cat_time_feature3,
    feature_1 / nullif(first_active_month_diff_from_today, 0) AS cat_time_ratio1,
    feature_2 / nullif(first_active_month_diff_from_today, 0) AS cat_time_ratio2,
    feature_3 / nullif(first_active_month_diff_from_today, 0) AS cat_time_ratio3,
    feature_1 + feature_2 + feature_3 AS feature_sum,
    feature_sum / 3 AS feature_mean,
    list_max([feature_1, feature_2, feature_3]) AS feature_max,
    list_min([feature_1, feature_2, feature_3]) AS feature_min,
    list_stddev_samp([feature_1, feature_2, feature_3]) AS feature_std,
    cat_time_feature1 AS days_feature_1,
    cat_time_ratio1 AS days_feature_1_ratio,
    cat_time_feature2 AS days_feature_2,
    cat_time_ratio2 AS days_feature_2_ratio,
    cat_time_feature3 AS days_feature_3,
    cat_time_ratio3 AS days_feature_3_ratio
FROM encoded
