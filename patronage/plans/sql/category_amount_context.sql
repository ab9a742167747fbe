SELECT
    period, card_id, purchase_date, category_2, category_3, purchase_amount,
    if(category_2 IS NULL, NULL, avg(purchase_amount) OVER by_category_2) AS category_2_mean,
    if(category_2 IS NULL, NULL, min(purchase_amount) OVER by_category_2) AS category_2_min,
    if(category_2 IS NULL, NULL, max(purchase_amount) OVER by_category_2) AS category_2_max,
    if(category_2 IS NULL, NULL, coalesce(sum(purchase_amount) OVER by_category_2, 0)) AS category_2_sum,
    if(category_3 IS NULL, NULL, avg(purchase_amount) OVER by_category_3) AS category_3_mean,
    if(category_3 IS NULL, NULL, min(purchase_amount) OVER by_category_3) AS category_3_min,
    if(category_3 IS NULL, NULL, max(purchase_amount) OVER by_category_3) AS category_3_max,
    if(category_3 IS NULL, NULL, coalesce(sum(purchase_amount) OVER by_category_3, 0)) AS category_3_sum
FROM {{clean_transactions}}
WINDOW by_category_2 AS (PARTITION BY period, category_2), by_category_3 AS (PARTITION BY period, category_3)
