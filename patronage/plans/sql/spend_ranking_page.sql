SELECT * FROM {{rank_cards_by_spend}} WHERE place BETWEEN 51 AND 100
