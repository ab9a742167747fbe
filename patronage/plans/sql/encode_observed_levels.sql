WITH pooled AS {{pool_transactions}},
levels AS (
    SELECT
        list_sort(list_distinct(list(category_2))) AS codes,
        list_sort(list_distinct(list(category_3))) AS grades
    FROM pooled
)
SELECT
    period, card_id, purchase_date, category_2, category_3,
    [(category_2 IS NOT DISTINCT FROM code)::INTEGER FOR code IN codes]
        || [(category_3 IS NOT DISTINCT FROM grade)::INTEGER FOR grade IN grades] AS indicators
FROM pooled, levels
