SELECT
    *,
    rare_cards / all_cards AS rare_rate,
    rare_cards / nullif(sum(rare_cards) OVER (PARTITION BY feature), 0) AS share_of_rare,
    other_cards / nullif(sum(other_cards) OVER (PARTITION BY feature), 0) AS share_of_other
FROM (
    SELECT
        feature, level, count(*) AS all_cards,
        count(*) FILTER (target < -30) AS rare_cards, count(*) FILTER (target >= -30) AS other_cards
    FROM train_cards UNPIVOT (level FOR feature IN (feature_1, feature_2, feature_3))
    GROUP BY feature, level
)
