SELECT
    period, card_id, t.merchant_id, purchase_date,
    m.merchant_id IS NOT NULL AS merchant_found,
    m.* EXCLUDE (merchant_id, merchant_category_id, subsector_id, city_id, state_id)
FROM {{all_transactions}} t
LEFT JOIN {{finite_merchants}} m ON m.merchant_id = t.merchant_id
