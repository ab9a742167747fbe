SELECT
    card_id,
    count(*) FILTER (period = 'historical') AS history_rows,
    count(*) FILTER (period = 'new') AS new_rows,
    coalesce(sum(installments), 0)::BIGINT AS installments,
    coalesce(sum(purchase_amount), 0) AS purchase_amount,
    min(purchase_date) AS first_purchase,
    max(purchase_date) AS last_purchase
FROM {{all_transactions}}
GROUP BY card_id
