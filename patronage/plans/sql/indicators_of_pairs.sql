-- Per-card statistics, in long form, of the merchant flags and levels in a table named pairs.
WITH flags AS (
    SELECT card_id, 'category_1' AS name, CASE category_1 WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS flag
    FROM pairs
    UNION ALL
    SELECT card_id, 'category_4' AS name, CASE category_4 WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS flag
    FROM pairs
    UNION ALL
    SELECT card_id, 'category_2_' || level, if(category_2 = level, 1, 0)
    FROM pairs, generate_series(1, 5) levels(level)
    UNION ALL
    SELECT card_id, 'active_months_lag3_' || level, if(active_months_lag3 = level, 1, 0)
    FROM pairs, generate_series(1, 3) levels(level)
    UNION ALL
    SELECT card_id, 'active_months_lag6_' || level, if(active_months_lag6 = level, 1, 0)
    FROM pairs, generate_series(1, 6) levels(level)
    UNION ALL
    SELECT card_id, 'active_months_lag12_' || level, if(active_months_lag12 = level, 1, 0)
    FROM pairs, generate_series(1, 12) levels(level)
    UNION ALL
    SELECT card_id, 'most_recent_sales_range_' || lower(level), if(most_recent_sales_range = level, 1, 0)
    FROM pairs, unnest(['A', 'B', 'C', 'D', 'E']) levels(level)
    UNION ALL
    SELECT card_id, 'most_recent_purchases_range_' || lower(level), if(most_recent_purchases_range = level, 1, 0)
    FROM pairs, unnest(['A', 'B', 'C', 'D', 'E']) levels(level)
)
SELECT card_id, 'merchant_merchant_group_id_nunique' AS feature, count(DISTINCT merchant_group_id)::DOUBLE AS value
FROM pairs
GROUP BY card_id
UNION ALL
SELECT
    card_id,
    'merchant_' || name || unnest(['_sum', '_mean', '_std']),
    unnest([coalesce(sum(flag), 0), avg(flag), stddev_samp(flag)])
FROM flags
GROUP BY card_id, name
