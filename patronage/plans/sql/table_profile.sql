SELECT
    table_name, column_name, data_type,
    count(*) AS row_count,
    count(text) FILTER (number IS NULL OR isfinite(number)) AS filled_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    min(CASE data_type WHEN 'string' THEN text WHEN 'timestamp_ntz' THEN left(text, 19) END) AS min_text,
    max(CASE data_type WHEN 'string' THEN text WHEN 'timestamp_ntz' THEN left(text, 19) END) AS max_text
FROM {{source_cells}}
GROUP BY table_name, column_name, data_type
