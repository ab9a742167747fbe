WITH purchases AS (
    SELECT *, purchase_amount - avg(purchase_amount) OVER (PARTITION BY merchant_id) AS purchase_amount_centred
    FROM {{all_transactions}}
    WHERE period = 'historical' AND merchant_id IS NOT NULL
)
SELECT
    merchant_id,
    count(*) AS card_id_size,
    count(DISTINCT card_id) AS card_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    min(purchase_amount) AS purchase_amount_min,
    max(purchase_amount) AS purchase_amount_max,
    var_samp(purchase_amount) AS purchase_amount_var,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    CASE WHEN count(purchase_amount) < 3 THEN NULL
        WHEN min(purchase_amount) = max(purchase_amount) THEN 0
        ELSE sum(pow(purchase_amount_centred, 3)) / pow(stddev_samp(purchase_amount), 3)
            * count(purchase_amount) / (count(purchase_amount) - 1) / (count(purchase_amount) - 2)
    END AS purchase_amount_skew,
    avg(installments) AS installments_mean,
    max(installments) AS installments_max,
    (
        SELECT category_3 FROM purchases WHERE merchant_id = p.merchant_id AND category_3 IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS category_3_mode,
    min(purchase_date) AS purchase_date_min,
    max(purchase_date) AS purchase_date_max,
    (purchase_date_max::DATE - purchase_date_min::DATE)::INT AS purchase_date_ptp
FROM purchases p
GROUP BY merchant_id
