-- Each training card's rare flag and its simple activity signals.
SELECT
    card_id,
    target < -30 AS rare,
    count(*) FILTER (period = 'historical') AS history_rows,
    count(*) FILTER (period = 'new') AS new_rows,
    count(*) FILTER (period = 'historical' AND authorized_flag = 'N') / nullif(history_rows, 0) AS declined_share,
    date_diff('second', max(purchase_date) FILTER (period = 'historical'), TIMESTAMP '2018-05-01') AS idle_seconds
FROM train_cards
LEFT JOIN {{all_transactions}} USING (card_id)
GROUP BY card_id, target
