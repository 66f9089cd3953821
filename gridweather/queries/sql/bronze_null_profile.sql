WITH cells AS (
    SELECT 'bronze_balance' AS table_name, * FROM (SELECT COLUMNS(*) IS NULL FROM bronze_balance)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_climate', * FROM (SELECT COLUMNS(*) IS NULL FROM bronze_climate)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) FILTER (is_null) AS null_count,
       null_count / total_rows AS null_ratio
FROM cells GROUP BY table_name, column_name
