WITH listings AS {{finite_merchants}}
SELECT * REPLACE (
    coalesce(avg_sales_lag3, avg(avg_sales_lag3) OVER ()) AS avg_sales_lag3,
    coalesce(avg_purchases_lag3, avg(avg_purchases_lag3) OVER ()) AS avg_purchases_lag3,
    coalesce(avg_sales_lag6, avg(avg_sales_lag6) OVER ()) AS avg_sales_lag6,
    coalesce(avg_purchases_lag6, avg(avg_purchases_lag6) OVER ()) AS avg_purchases_lag6,
    coalesce(avg_sales_lag12, avg(avg_sales_lag12) OVER ()) AS avg_sales_lag12,
    coalesce(avg_purchases_lag12, avg(avg_purchases_lag12) OVER ()) AS avg_purchases_lag12,
    coalesce(m.merchant_group_id, (
        SELECT merchant_group_id FROM listings WHERE merchant_group_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS merchant_group_id,
    coalesce(m.merchant_category_id, (
        SELECT merchant_category_id FROM listings WHERE merchant_category_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS merchant_category_id,
    coalesce(m.subsector_id, (
        SELECT subsector_id FROM listings WHERE subsector_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS subsector_id,
    coalesce(m.city_id, (
        SELECT city_id FROM listings WHERE city_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS city_id,
    coalesce(m.state_id, (
        SELECT state_id FROM listings WHERE state_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS state_id,
    coalesce(m.category_1, (
        SELECT category_1 FROM listings WHERE category_1 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_1,
    coalesce(m.category_2, (
        SELECT category_2 FROM listings WHERE category_2 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_2,
    coalesce(m.category_4, (
        SELECT category_4 FROM listings WHERE category_4 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_4,
    coalesce(m.numerical_1, (
        SELECT numerical_1 FROM listings WHERE numerical_1 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS numerical_1,
    coalesce(m.numerical_2, (
        SELECT numerical_2 FROM listings WHERE numerical_2 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS numerical_2,
    coalesce(m.most_recent_sales_range, (
        SELECT most_recent_sales_range FROM listings WHERE most_recent_sales_range IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS most_recent_sales_range,
    coalesce(m.most_recent_purchases_range, (
        SELECT most_recent_purchases_range FROM listings WHERE most_recent_purchases_range IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS most_recent_purchases_range,
    coalesce(m.active_months_lag3, (
        SELECT active_months_lag3 FROM listings WHERE active_months_lag3 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS active_months_lag3,
    coalesce(m.active_months_lag6, (
        SELECT active_months_lag6 FROM listings WHERE active_months_lag6 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS active_months_lag6,
    coalesce(m.active_months_lag12, (
        SELECT active_months_lag12 FROM listings WHERE active_months_lag12 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS active_months_lag12
)
FROM listings m
