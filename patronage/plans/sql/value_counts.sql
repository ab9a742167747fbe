SELECT
    table_name,
    if(column_name = 'purchase_date', 'purchase_year', column_name) AS column_name,
    CASE column_name
        WHEN 'purchase_date' THEN year(text::TIMESTAMP)::VARCHAR
        WHEN 'category_2' THEN printf('%.1f', round(number, 1))
        ELSE text
    END AS value,
    count(*) AS row_count
FROM {{source_cells}}
WHERE text IS NOT NULL AND (number IS NULL OR isfinite(number)) AND (
    column_name IN ('authorized_flag', 'installments', 'purchase_date')
    OR regexp_matches(column_name, '^(category|most_recent|active_months)_')
    OR (table_name = 'train_cards' AND column_name = 'first_active_month')
)
GROUP BY 1, 2, 3
