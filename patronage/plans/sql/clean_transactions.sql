WITH purchases AS {{unfilled_transactions}}
SELECT *, purchase_amount / (installments + 0.01::DOUBLE) AS price
FROM (SELECT * REPLACE (
    coalesce(p.merchant_id, (
        SELECT merchant_id FROM purchases WHERE merchant_id IS NOT NULL AND period = p.period
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS merchant_id,
    coalesce(p.category_2, (
        SELECT category_2 FROM purchases WHERE category_2 IS NOT NULL AND period = p.period
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_2,
    coalesce(p.category_3, (
        SELECT category_3 FROM purchases WHERE category_3 IS NOT NULL AND period = p.period
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS category_3,
    coalesce(p.installments, (
        SELECT installments FROM purchases WHERE installments IS NOT NULL AND period = p.period
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS installments
) FROM purchases p)
