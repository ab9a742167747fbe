-- Box-plot figures of the target for each series and level of a table named members.
WITH boxes AS (
    SELECT
        series, level,
        quantile_cont(target, 0.25) AS q1, quantile_cont(target, 0.5) AS median, quantile_cont(target, 0.75) AS q3
    FROM members
    GROUP BY series, level
)
SELECT
    series, level, count(*) AS cards, q1, median, q3,
    min(target) FILTER (inside) AS lower_whisker,
    max(target) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, target BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM members JOIN boxes USING (series, level)
)
GROUP BY series, level, q1, median, q3
