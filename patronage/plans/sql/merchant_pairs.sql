-- Each pooled transaction with every listing of its merchant, or once with nulls if there is none.
SELECT card_id, m.*
FROM {{pool_transactions}} t
LEFT JOIN {{finite_merchants}} m ON m.merchant_id = t.merchant_id
