WITH cards AS {{all_cards}},
purchases AS {{all_transactions}},
repeated AS (SELECT merchant_id, count(*) AS listings FROM merchants GROUP BY merchant_id HAVING count(*) > 1)
SELECT 'repeated_merchants' AS check_name, count(*) AS key_count, coalesce(sum(listings), 0)::BIGINT AS row_count
FROM repeated
UNION ALL
SELECT 'multiplied_transactions', count(DISTINCT merchant_id), coalesce(sum(listings - 1), 0)::BIGINT
FROM purchases JOIN repeated USING (merchant_id)
UNION ALL
SELECT 'unlisted_merchants', count(DISTINCT merchant_id), count(merchant_id)
FROM purchases ANTI JOIN merchants USING (merchant_id)
UNION ALL
SELECT 'unlisted_cards', count(DISTINCT card_id), count(*) FROM purchases ANTI JOIN cards USING (card_id)
UNION ALL
SELECT 'cards_in_both_sets', count(*), 2 * count(*) FROM train_cards JOIN scoring_cards USING (card_id)
UNION ALL
SELECT 'cards_without_history', count(DISTINCT card_id), count(*)
FROM cards ANTI JOIN historical_transactions USING (card_id)
UNION ALL
SELECT 'cards_without_new', count(DISTINCT card_id), count(*)
FROM cards ANTI JOIN new_transactions USING (card_id)
