-- Per-card statistics of the merchant measures in a table named pairs.
SELECT
    card_id,
    coalesce(sum(numerical_1), 0) AS merchant_numerical_1_sum,
    avg(numerical_1) AS merchant_numerical_1_mean,
    min(numerical_1) AS merchant_numerical_1_min,
    max(numerical_1) AS merchant_numerical_1_max,
    stddev_samp(numerical_1) AS merchant_numerical_1_std,
    coalesce(sum(numerical_2), 0) AS merchant_numerical_2_sum,
    avg(numerical_2) AS merchant_numerical_2_mean,
    min(numerical_2) AS merchant_numerical_2_min,
    max(numerical_2) AS merchant_numerical_2_max,
    stddev_samp(numerical_2) AS merchant_numerical_2_std,
    coalesce(sum(avg_sales_lag3), 0) AS merchant_avg_sales_lag3_sum,
    avg(avg_sales_lag3) AS merchant_avg_sales_lag3_mean,
    stddev_samp(avg_sales_lag3) AS merchant_avg_sales_lag3_std,
    coalesce(sum(avg_purchases_lag3), 0) AS merchant_avg_purchases_lag3_sum,
    avg(avg_purchases_lag3) AS merchant_avg_purchases_lag3_mean,
    stddev_samp(avg_purchases_lag3) AS merchant_avg_purchases_lag3_std,
    coalesce(sum(avg_sales_lag6), 0) AS merchant_avg_sales_lag6_sum,
    avg(avg_sales_lag6) AS merchant_avg_sales_lag6_mean,
    stddev_samp(avg_sales_lag6) AS merchant_avg_sales_lag6_std,
    coalesce(sum(avg_purchases_lag6), 0) AS merchant_avg_purchases_lag6_sum,
    avg(avg_purchases_lag6) AS merchant_avg_purchases_lag6_mean,
    stddev_samp(avg_purchases_lag6) AS merchant_avg_purchases_lag6_std,
    coalesce(sum(avg_sales_lag12), 0) AS merchant_avg_sales_lag12_sum,
    avg(avg_sales_lag12) AS merchant_avg_sales_lag12_mean,
    stddev_samp(avg_sales_lag12) AS merchant_avg_sales_lag12_std,
    coalesce(sum(avg_purchases_lag12), 0) AS merchant_avg_purchases_lag12_sum,
    avg(avg_purchases_lag12) AS merchant_avg_purchases_lag12_mean,
    stddev_samp(avg_purchases_lag12) AS merchant_avg_purchases_lag12_std
FROM pairs
GROUP BY card_id
