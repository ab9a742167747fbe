SELECT
    card_set,
    card_id,
    if(feature_1 = 1, 1, 0) AS feature_1_1,
    if(feature_1 = 2, 1, 0) AS feature_1_2,
    if(feature_1 = 3, 1, 0) AS feature_1_3,
    if(feature_1 = 4, 1, 0) AS feature_1_4,
    if(feature_1 = 5, 1, 0) AS feature_1_5,
    if(feature_2 = 1, 1, 0) AS feature_2_1,
    if(feature_2 = 2, 1, 0) AS feature_2_2,
    if(feature_2 = 3, 1, 0) AS feature_2_3,
    if(feature_3 = 0, 1, 0) AS feature_3_0,
    if(feature_3 = 1, 1, 0) AS feature_3_1,
    date_diff('month', activation, DATE '2018-05-01')::INT AS first_active_month_diff_from_today,
    year(activation)::INT AS year_of_joining
FROM {{all_cards}}
