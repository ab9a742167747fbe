SELECT card_id, purchases, spend, row_number() OVER (ORDER BY spend DESC, card_id) AS place
FROM {{historical_spend}}
