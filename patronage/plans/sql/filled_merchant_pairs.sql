-- The pairs, with gaps filled by each attribute's mean or most frequent value over all pairs.
WITH raw_pairs AS {{merchant_pairs}}
SELECT * REPLACE (
    coalesce(avg_sales_lag3, avg(avg_sales_lag3) OVER ()) AS avg_sales_lag3,
    coalesce(avg_purchases_lag3, avg(avg_purchases_lag3) OVER ()) AS avg_purchases_lag3,
    coalesce(avg_sales_lag6, avg(avg_sales_lag6) OVER ()) AS avg_sales_lag6,
    coalesce(avg_purchases_lag6, avg(avg_purchases_lag6) OVER ()) AS avg_purchases_lag6,
    coalesce(avg_sales_lag12, avg(avg_sales_lag12) OVER ()) AS avg_sales_lag12,
    coalesce(avg_purchases_lag12, avg(avg_purchases_lag12) OVER ()) AS avg_purchases_lag12,
    coalesce(p.merchant_group_id, (
        SELECT merchant_group_id FROM raw_pairs WHERE merchant_group_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS merchant_group_id,
    coalesce(p.category_1, (
        SELECT category_1 FROM raw_pairs WHERE category_1 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_1,
    coalesce(p.category_2, (
        SELECT category_2 FROM raw_pairs WHERE category_2 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_2,
    coalesce(p.category_4, (
        SELECT category_4 FROM raw_pairs WHERE category_4 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_4,
    coalesce(p.numerical_1, (
        SELECT numerical_1 FROM raw_pairs WHERE numerical_1 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS numerical_1,
    coalesce(p.numerical_2, (
        SELECT numerical_2 FROM raw_pairs WHERE numerical_2 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS numerical_2,
    coalesce(p.most_recent_sales_range, (
        SELECT most_recent_sales_range FROM raw_pairs WHERE most_recent_sales_range IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS most_recent_sales_range,
    coalesce(p.most_recent_purchases_range, (
        SELECT most_recent_purchases_range FROM raw_pairs WHERE most_recent_purchases_range IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS most_recent_purchases_range,
    coalesce(p.active_months_lag3, (
        SELECT active_months_lag3 FROM raw_pairs WHERE active_months_lag3 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS active_months_lag3,
    coalesce(p.active_months_lag6, (
        SELECT active_months_lag6 FROM raw_pairs WHERE active_months_lag6 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS active_months_lag6,
    coalesce(p.active_months_lag12, (
        SELECT active_months_lag12 FROM raw_pairs WHERE active_months_lag12 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS active_months_lag12
)
FROM raw_pairs p
