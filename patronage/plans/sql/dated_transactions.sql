-- Transactions with their calendar parts and flags.
SELECT
    period, card_id, purchase_date, month_lag, purchase_amount,
    year(purchase_date)::INT AS purchase_year,
    quarter(purchase_date)::INT AS purchase_quarter,
    month(purchase_date)::INT AS purchase_month,
    monthname(purchase_date) AS month_name,
    day(purchase_date)::INT AS purchase_day,
    hour(purchase_date)::INT AS purchase_hour,
    week(purchase_date)::INT AS week_of_year,
    (isodow(purchase_date) - 1)::INT AS weekday,
    (isodow(purchase_date) >= 6)::INT AS is_weekend,
    (isodow(purchase_date) >= 5)::INT AS is_long_weekend,
    CASE
        WHEN purchase_hour BETWEEN 4 AND 11 THEN 'Morning'
        WHEN purchase_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN purchase_hour BETWEEN 17 AND 21 THEN 'Evening'
        ELSE 'Night'
    END AS day_part,
    CASE WHEN purchase_day <= 10 THEN 'Early' WHEN purchase_day <= 20 THEN 'Mid' ELSE 'End' END AS month_phase,
    -- The holidays as month-day, the same in both years.
    (purchase_year IN (2017, 2018) AND strftime(purchase_date, '%m-%d') IN (
        '01-01', '02-14', '04-14', '04-16', '04-21', '05-01', '06-15', '08-28',
        '09-07', '10-12', '11-02', '11-15', '12-24', '12-25', '12-31'
    ))::INT AS purchase_on_holiday
FROM {{all_transactions}}
