WITH periods AS (
    SELECT period, card_id, count(*) * coalesce(sum(purchase_amount), 0) / nullif(avg(month_diff), 0) AS worth
    FROM {{transaction_amount_features}}
    GROUP BY period, card_id
)
SELECT card_set, c.card_id, h.worth AS clv, n.worth AS new_clv
FROM {{all_cards}} c
LEFT JOIN periods h ON h.card_id = c.card_id AND h.period = 'historical'
LEFT JOIN periods n ON n.card_id = c.card_id AND n.period = 'new'
