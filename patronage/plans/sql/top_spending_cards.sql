SELECT * FROM {{historical_spend}} ORDER BY spend DESC, card_id LIMIT 25
