SELECT *, 100 * matching_rows / nullif(total_rows, 0) AS percent
FROM (
    SELECT 'rare_cards', count(*) FILTER (target < -30), count(*) FROM train_cards
    UNION ALL
    SELECT 'authorized_historical', count(*) FILTER (authorized_flag = 'Y'), count(*) FROM historical_transactions
    UNION ALL
    SELECT 'authorized_new', count(*) FILTER (authorized_flag = 'Y'), count(*) FROM new_transactions
    UNION ALL
    SELECT 'merchants_active_3', count(*) FILTER (active_months_lag3 = 3), count(*) FROM merchants
    UNION ALL
    SELECT 'merchants_active_6', count(*) FILTER (active_months_lag6 = 6), count(*) FROM merchants
    UNION ALL
    SELECT 'merchants_active_12', count(*) FILTER (active_months_lag12 = 12), count(*) FROM merchants
) counts(measure, matching_rows, total_rows)
