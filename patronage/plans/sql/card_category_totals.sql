WITH totals AS (
    SELECT
        card_id,
        coalesce(sum(installments), 0)::BIGINT AS installments,
        coalesce(sum(purchase_amount), 0) AS purchase_amount,
        count(*) FILTER (category_1 = 'N') AS category_1_n,
        count(*) FILTER (category_1 = 'Y') AS category_1_y,
        count(*) FILTER (category_2 = 1) AS category_2_1,
        count(*) FILTER (category_2 = 2) AS category_2_2,
        count(*) FILTER (category_2 = 3) AS category_2_3,
        count(*) FILTER (category_2 = 4) AS category_2_4,
        count(*) FILTER (category_2 = 5) AS category_2_5,
        count(*) FILTER (category_3 = 'A') AS category_3_a,
        count(*) FILTER (category_3 = 'B') AS category_3_b,
        count(*) FILTER (category_3 = 'C') AS category_3_c
    FROM {{all_transactions}}
    GROUP BY card_id
)
SELECT card_id, target, totals.* EXCLUDE (card_id) FROM train_cards LEFT JOIN totals USING (card_id)
