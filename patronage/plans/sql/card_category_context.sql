SELECT period, card_id, avg(COLUMNS('^category_[23]_'))
FROM {{category_amount_context}}
GROUP BY period, card_id
