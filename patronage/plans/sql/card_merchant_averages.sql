SELECT card_id, target, avg(COLUMNS('^avg_'))
FROM train_cards
LEFT JOIN {{all_transactions}} USING (card_id)
LEFT JOIN {{impute_merchants}} USING (merchant_id)
GROUP BY card_id, target
