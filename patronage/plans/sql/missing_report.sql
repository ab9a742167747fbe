SELECT
    table_name,
    column_name,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    count(*) FILTER (isinf(number)) AS infinite_count,
    100 * (null_count + nan_count + infinite_count) / count(*) AS missing_percent
FROM {{source_cells}}
GROUP BY table_name, column_name
HAVING null_count + nan_count + infinite_count > 0
