-- Cards per cell of a 20 by 20 grid of value and target, for each measure of a table named measures.
SELECT measure, x_bin, target_bin, count(*) AS cards, avg(target) AS target_mean
FROM (
    SELECT
        *,
        least(19, coalesce(floor(
            20 * (value - min(value) OVER same) / nullif(max(value) OVER same - min(value) OVER same, 0)
        ), 0))::INT AS x_bin,
        least(19, coalesce(floor(
            20 * (target - min(target) OVER same) / nullif(max(target) OVER same - min(target) OVER same, 0)
        ), 0))::INT AS target_bin
    FROM measures
    WHERE value IS NOT NULL
    WINDOW same AS (PARTITION BY measure)
)
GROUP BY measure, x_bin, target_bin
