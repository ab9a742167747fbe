-- Both periods as one table, with null in place of NaN and infinities.
SELECT * REPLACE (
    if(isfinite(category_2), category_2, NULL) AS category_2,
    if(isfinite(purchase_amount), purchase_amount, NULL) AS purchase_amount
)
FROM (
    SELECT 'historical' AS period, * FROM historical_transactions
    UNION ALL BY NAME
    SELECT 'new' AS period, * FROM new_transactions
)
