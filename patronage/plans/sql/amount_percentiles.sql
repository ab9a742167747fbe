SELECT
    source,
    unnest(range(90, 101))::INT AS percent,
    unnest(quantile_cont(purchase_amount, [0.90, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99, 1.00])) AS amount
FROM unnest(['historical', 'new', 'pooled']) sources(source)
LEFT JOIN {{all_transactions}} ON source IN (period, 'pooled')
GROUP BY source
