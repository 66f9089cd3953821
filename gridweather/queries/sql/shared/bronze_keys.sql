-- The keys and lineage of both bronze tables.
WITH balance AS (FROM bronze_balance), climate AS (FROM bronze_climate)
SELECT 'bronze_balance' AS table_name, row_id, source_file, loaded_at, own_date,
       technology_id AS key_id, datetime AS key_time
FROM ${dated_balance}
UNION ALL
SELECT 'bronze_climate', row_id, source_file, loaded_at, own_date, indicativo, fecha
FROM ${dated_climate}
