WITH series_values AS (
    SELECT 'target' AS series, target AS v FROM train_cards
    UNION ALL
    SELECT series, v FROM merchants UNPIVOT (v FOR series IN (COLUMNS('^(numerical|avg)_'))) WHERE isfinite(v)
),
grids AS (
    SELECT series, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
    FROM series_values
    GROUP BY series
    HAVING min(v) < max(v)
),
points AS (SELECT series, h, step::INT AS point, lo + step * (hi - lo) / 99 AS x FROM grids, range(100) steps(step))
SELECT series, point, x, h AS bandwidth, avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM points
JOIN series_values USING (series)
GROUP BY series, point, x, h
