WITH measures AS (
    SELECT *, 'spend' AS measure, spend AS value FROM train_cards LEFT JOIN {{historical_spend}} USING (card_id)
)
SELECT
    card_id, target,
    spend AS sum_hist_trans, mean AS mean_hist_trans, std AS std_hist_trans,
    min AS min_hist_trans, max AS max_hist_trans,
    decile
FROM measures
LEFT JOIN (SELECT card_id, decile FROM {{deciles_of_measures}}) USING (card_id)
