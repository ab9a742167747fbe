-- Both card sets as one table, with the rare flag and the first day of a valid activation month.
SELECT
    *,
    (target < -30)::INT AS rare_datapoints,
    CASE WHEN regexp_full_match(first_active_month, '[0-9]{4}-[0-9]{2}')
        THEN try_cast(first_active_month || '-01' AS DATE)
    END AS activation
FROM (
    SELECT 'train' AS card_set, * FROM train_cards
    UNION ALL BY NAME
    SELECT 'scoring' AS card_set, * FROM scoring_cards
)
