WITH measures AS (
    SELECT
        totals.target,
        unnest(['tenure_months', 'installments', 'purchase_amount']) AS measure,
        unnest([date_diff('month', activation, DATE '2018-05-01'), installments, round(purchase_amount, 6)]) AS value
    FROM {{card_category_totals}} totals
    JOIN {{all_cards}} USING (card_id)
    WHERE card_set = 'train'
)
SELECT * FROM {{grid_of_measures}}
