-- Transactions with capped amounts, 0/1 flags and null for unknown installments.
SELECT * REPLACE (
    CASE authorized_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS authorized_flag,
    CASE category_1 WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS category_1,
    if(installments IN (-1, 999), NULL, installments) AS installments,
    if(purchase_amount > 0.8, 0.8, purchase_amount) AS purchase_amount
)
FROM {{all_transactions}}
