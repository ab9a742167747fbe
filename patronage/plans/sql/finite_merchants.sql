-- The merchant list with null in place of NaN and infinities.
SELECT * REPLACE (
    if(isfinite(category_2), category_2, NULL) AS category_2,
    if(isfinite(numerical_1), numerical_1, NULL) AS numerical_1,
    if(isfinite(numerical_2), numerical_2, NULL) AS numerical_2,
    if(isfinite(avg_sales_lag3), avg_sales_lag3, NULL) AS avg_sales_lag3,
    if(isfinite(avg_purchases_lag3), avg_purchases_lag3, NULL) AS avg_purchases_lag3,
    if(isfinite(avg_sales_lag6), avg_sales_lag6, NULL) AS avg_sales_lag6,
    if(isfinite(avg_purchases_lag6), avg_purchases_lag6, NULL) AS avg_purchases_lag6,
    if(isfinite(avg_sales_lag12), avg_sales_lag12, NULL) AS avg_sales_lag12,
    if(isfinite(avg_purchases_lag12), avg_purchases_lag12, NULL) AS avg_purchases_lag12
)
FROM merchants
