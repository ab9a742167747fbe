WITH labelled AS (SELECT *, target AS y FROM train_cards),
errors AS (
    SELECT model, split, count(*) AS cards, sqrt(avg(pow(y - guess, 2))) AS rmse, avg(abs(y - guess)) AS mae
    FROM {{group_means_of_labels}} UNPIVOT (guess FOR split IN (in_sample AS train, left_out AS cv))
    GROUP BY model, split
)
SELECT *, row_number() OVER (PARTITION BY split ORDER BY round(rmse, 9), model)::INT AS place FROM errors
