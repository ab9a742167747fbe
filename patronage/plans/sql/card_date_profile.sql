WITH purchases AS (
    SELECT *, (floor((DATE '2018-05-01' - purchase_date::DATE) / 30) + month_lag)::INT AS month_diff
    FROM {{dated_transactions}}
)
SELECT
    period,
    card_id,
    coalesce(sum(is_weekend), 0)::BIGINT AS is_weekend_sum,
    avg(is_weekend) AS is_weekend_mean,
    coalesce(sum(purchase_on_holiday), 0)::BIGINT AS purchase_on_holiday_sum,
    avg(purchase_on_holiday) AS purchase_on_holiday_mean,
    count(DISTINCT weekday) AS weekday_nunique,
    coalesce(sum(weekday), 0)::BIGINT AS weekday_sum,
    avg(weekday) AS weekday_mean,
    count(DISTINCT purchase_hour) AS purchase_hour_nunique,
    avg(purchase_hour) AS purchase_hour_mean,
    min(purchase_hour) AS purchase_hour_min,
    max(purchase_hour) AS purchase_hour_max,
    count(DISTINCT week_of_year) AS week_of_year_nunique,
    avg(week_of_year) AS week_of_year_mean,
    min(week_of_year) AS week_of_year_min,
    max(week_of_year) AS week_of_year_max,
    coalesce(sum(month_diff), 0)::BIGINT AS month_diff_sum,
    avg(month_diff) AS month_diff_mean,
    min(month_diff) AS month_diff_min,
    max(month_diff) AS month_diff_max,
    var_samp(month_diff) AS month_diff_var,
    CASE WHEN count(month_diff) < 3 THEN NULL
        WHEN min(month_diff) = max(month_diff) THEN 0
        ELSE sum(pow(month_diff_centred, 3)) / pow(stddev_samp(month_diff), 3)
            * count(month_diff) / (count(month_diff) - 1) / (count(month_diff) - 2)
    END AS month_diff_skew,
    count(DISTINCT purchase_day) AS purchase_day_nunique,
    coalesce(sum(purchase_day), 0)::BIGINT AS purchase_day_sum,
    min(purchase_day) AS purchase_day_min,
    min(purchase_date::DATE) AS purchase_date_min,
    max(purchase_date::DATE) AS purchase_date_max,
    coalesce(sum(purchase_month), 0)::BIGINT AS purchase_month_sum,
    avg(purchase_month) AS purchase_month_mean,
    count(DISTINCT purchase_month) AS purchase_month_nunique,
    (DATE '2018-05-01' - purchase_date_max)::INT AS purchase_date_max_diff_now,
    (DATE '2018-05-01' - purchase_date_min)::INT AS purchase_date_min_diff_now
FROM (SELECT *, month_diff - avg(month_diff) OVER (PARTITION BY period, card_id) AS month_diff_centred FROM purchases)
GROUP BY period, card_id
