-- Statistics of each card's raw historical amounts.
SELECT
    card_id,
    count(*) AS purchases,
    round(coalesce(sum(purchase_amount), 0), 6) AS spend,
    avg(purchase_amount) AS mean,
    stddev_samp(purchase_amount) AS std,
    min(purchase_amount) AS min,
    max(purchase_amount) AS max
FROM {{all_transactions}}
WHERE period = 'historical'
GROUP BY card_id
