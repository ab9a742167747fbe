SELECT
    purchase_date::DATE AS purchase_day,
    count(*) AS purchases,
    count(*) FILTER (authorized_flag = 'Y') AS authorized,
    100 * authorized / purchases AS authorized_percent,
    count(*) FILTER (merchant_id IS NULL) AS missing_merchant,
    count(*) FILTER (installments IS NULL OR installments IN (-1, 999)) AS unknown_installments,
    count(*) FILTER (purchase_amount IS NULL) AS missing_amount,
    count(*) FILTER (purchase_amount > 0.8) AS over_cap
FROM {{all_transactions}}
WHERE period = 'historical'
GROUP BY purchase_day
