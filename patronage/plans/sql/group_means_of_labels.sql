-- For a table named labelled: each card's group mean of y, with and without itself, under four groupings.
SELECT
    model,
    y,
    avg(y) OVER peers AS in_sample,
    coalesce(
        (sum(y) OVER peers - y) / nullif(count(*) OVER peers - 1, 0),
        (sum(y) OVER everyone - y) / nullif(count(*) OVER everyone - 1, 0),
        0
    ) AS left_out
FROM (
    SELECT
        y,
        unnest(['overall', 'by_feature_1', 'by_features', 'by_month']) AS model,
        unnest(['', feature_1::VARCHAR, [feature_1, feature_2, feature_3]::VARCHAR, first_active_month]) AS code
    FROM labelled
)
WINDOW peers AS (PARTITION BY model, code), everyone AS (PARTITION BY model)
