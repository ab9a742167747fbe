WITH labelled AS (SELECT *, (target < -30)::INT AS y FROM train_cards)
SELECT
    model,
    count(*) AS cards,
    avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss,
    avg(((left_out > 0.02)::INT = y)::INT) AS accuracy,
    avg(((left_out > 0.02)::INT <> y)::INT) AS misclassification
FROM (SELECT *, least(greatest(left_out, 1e-15), 1 - 1e-15) AS p FROM {{group_means_of_labels}})
GROUP BY model
