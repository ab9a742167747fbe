WITH purchases AS {{all_transactions}}
SELECT * FROM purchases
WHERE purchase_amount IS NULL OR purchase_amount <> (SELECT max(purchase_amount) FROM purchases)
