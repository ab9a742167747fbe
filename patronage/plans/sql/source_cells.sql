-- One row per cell of the source tables, with its type, its text and, for a numeric column, its number.
SELECT
    table_name, column_name, cell[2] AS text,
    CASE cell[1]
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(cell[1])
    END AS data_type,
    if(data_type IN ('int', 'bigint', 'double'), try_cast(text AS DOUBLE), NULL) AS number
FROM (
    SELECT 'train_cards' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM train_cards)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'scoring_cards' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM scoring_cards)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'historical_transactions' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM historical_transactions)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'new_transactions' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM new_transactions)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'merchants' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM merchants)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
