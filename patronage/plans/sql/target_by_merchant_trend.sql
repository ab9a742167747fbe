WITH measures AS (
    SELECT measure, round(trend, 6) AS value, target
    FROM {{card_merchant_averages}} UNPIVOT (trend FOR measure IN (COLUMNS('^avg_')))
)
SELECT * FROM {{grid_of_measures}}
