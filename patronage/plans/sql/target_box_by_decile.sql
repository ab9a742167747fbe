WITH measures AS (
    SELECT 'sum_hist_trans' AS measure, spend AS value, target
    FROM train_cards JOIN {{historical_spend}} USING (card_id)
    UNION ALL
    SELECT 'avg_sales_lag12', round(avg_sales_lag12, 6), target FROM {{card_merchant_averages}}
),
members AS (SELECT measure AS series, decile AS level, target FROM {{deciles_of_measures}})
SELECT series AS measure, level AS decile, * EXCLUDE (series, level) FROM {{boxes_of_members}}
