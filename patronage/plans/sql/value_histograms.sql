WITH series_values AS (
    SELECT period || '_amount' AS series, purchase_amount AS x FROM {{all_transactions}} WHERE x IS NOT NULL
    UNION ALL
    SELECT 'target', target FROM train_cards
),
ranges AS (
    SELECT series, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM series_values
    GROUP BY series
)
SELECT
    series,
    bin::INT AS bin,
    lo + bin * (hi - lo) / 10 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
    count(*) FILTER (least(9, floor(10 * (x - lo) / (hi - lo))) = bin) AS row_count
FROM series_values JOIN ranges USING (series), range(10) bins(bin)
GROUP BY series, bins.bin, lo, hi
