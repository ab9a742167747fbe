WITH purchases AS {{dated_transactions}}
SELECT
    card_id,
    count(*) FILTER (is_long_weekend = 1) AS is_weekend_sum,
    is_weekend_sum / count(*) AS is_weekend_mean,
    count(*) FILTER (purchase_on_holiday = 1) AS purchase_on_holiday_sum,
    purchase_on_holiday_sum / count(*) AS purchase_on_holiday_mean,
    count(*) FILTER (weekday = 0) AS weekday_0_sum,
    weekday_0_sum / count(*) AS weekday_0_mean,
    count(*) FILTER (weekday = 1) AS weekday_1_sum,
    weekday_1_sum / count(*) AS weekday_1_mean,
    count(*) FILTER (weekday = 2) AS weekday_2_sum,
    weekday_2_sum / count(*) AS weekday_2_mean,
    count(*) FILTER (weekday = 3) AS weekday_3_sum,
    weekday_3_sum / count(*) AS weekday_3_mean,
    count(*) FILTER (weekday = 4) AS weekday_4_sum,
    weekday_4_sum / count(*) AS weekday_4_mean,
    count(*) FILTER (weekday = 5) AS weekday_5_sum,
    weekday_5_sum / count(*) AS weekday_5_mean,
    count(*) FILTER (weekday = 6) AS weekday_6_sum,
    weekday_6_sum / count(*) AS weekday_6_mean,
    count(*) FILTER (month_name = 'April') AS purchase_month_april_sum,
    purchase_month_april_sum / count(*) AS purchase_month_april_mean,
    count(*) FILTER (month_name = 'August') AS purchase_month_august_sum,
    purchase_month_august_sum / count(*) AS purchase_month_august_mean,
    count(*) FILTER (month_name = 'December') AS purchase_month_december_sum,
    purchase_month_december_sum / count(*) AS purchase_month_december_mean,
    count(*) FILTER (month_name = 'February') AS purchase_month_february_sum,
    purchase_month_february_sum / count(*) AS purchase_month_february_mean,
    count(*) FILTER (month_name = 'January') AS purchase_month_january_sum,
    purchase_month_january_sum / count(*) AS purchase_month_january_mean,
    count(*) FILTER (month_name = 'July') AS purchase_month_july_sum,
    purchase_month_july_sum / count(*) AS purchase_month_july_mean,
    count(*) FILTER (month_name = 'June') AS purchase_month_june_sum,
    purchase_month_june_sum / count(*) AS purchase_month_june_mean,
    count(*) FILTER (month_name = 'March') AS purchase_month_march_sum,
    purchase_month_march_sum / count(*) AS purchase_month_march_mean,
    count(*) FILTER (month_name = 'May') AS purchase_month_may_sum,
    purchase_month_may_sum / count(*) AS purchase_month_may_mean,
    count(*) FILTER (month_name = 'November') AS purchase_month_november_sum,
    purchase_month_november_sum / count(*) AS purchase_month_november_mean,
    count(*) FILTER (month_name = 'October') AS purchase_month_october_sum,
    purchase_month_october_sum / count(*) AS purchase_month_october_mean,
    count(*) FILTER (month_name = 'September') AS purchase_month_september_sum,
    purchase_month_september_sum / count(*) AS purchase_month_september_mean,
    count(*) FILTER (day_part = 'Afternoon') AS purchase_time_afternoon_sum,
    purchase_time_afternoon_sum / count(*) AS purchase_time_afternoon_mean,
    count(*) FILTER (day_part = 'Evening') AS purchase_time_evening_sum,
    purchase_time_evening_sum / count(*) AS purchase_time_evening_mean,
    count(*) FILTER (day_part = 'Morning') AS purchase_time_morning_sum,
    purchase_time_morning_sum / count(*) AS purchase_time_morning_mean,
    count(*) FILTER (day_part = 'Night') AS purchase_time_night_sum,
    purchase_time_night_sum / count(*) AS purchase_time_night_mean,
    count(*) FILTER (month_phase = 'Early') AS purchase_month_time_early_sum,
    purchase_month_time_early_sum / count(*) AS purchase_month_time_early_mean,
    count(*) FILTER (month_phase = 'End') AS purchase_month_time_end_sum,
    purchase_month_time_end_sum / count(*) AS purchase_month_time_end_mean,
    count(*) FILTER (month_phase = 'Mid') AS purchase_month_time_mid_sum,
    purchase_month_time_mid_sum / count(*) AS purchase_month_time_mid_mean,
    (max(purchase_date)::DATE - min(purchase_date)::DATE)::INT AS purchase_date_ptp,
    (DATE '2018-05-01' - min(purchase_date)::DATE)::INT AS purchase_date_min,
    (DATE '2018-05-01' - max(purchase_date)::DATE)::INT AS purchase_date_max
FROM purchases
WHERE purchase_amount IS NULL OR purchase_amount <> (SELECT max(purchase_amount) FROM purchases)
GROUP BY card_id
