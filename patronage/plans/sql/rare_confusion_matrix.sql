WITH labelled AS (SELECT *, (target < -30)::INT AS y FROM train_cards),
flagged AS (SELECT y, (in_sample > 0.02)::INT AS flag FROM {{group_means_of_labels}} WHERE model = 'by_features')
SELECT
    actual,
    predicted,
    count(y) FILTER (flag = predicted) AS cards,
    cards / nullif(count(y), 0) AS share_of_actual
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN flagged ON y = actual
GROUP BY actual, predicted
