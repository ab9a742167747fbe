-- The rows of a table named measures, with the right-closed decile of each value within its measure.
-- A value lies above an interpolated edge exactly when more values than the edge's position lie below it.
SELECT * EXCLUDE (below, steps), if(below = 0, NULL, (10 * below - 1) // steps)::INT AS decile
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY measure ORDER BY value) - 1 AS below,
        count(*) OVER (PARTITION BY measure) - 1 AS steps
    FROM measures
    WHERE value IS NOT NULL
)
