WITH dates AS (
    SELECT table_name, own_date AS fecha FROM ${bronze_keys}
    UNION ALL SELECT 'silver_generation', fecha FROM silver_generation
    UNION ALL SELECT 'silver_weather', fecha FROM silver_weather
    UNION ALL SELECT 'mart', fecha FROM ${daily_mart}
), dated_tables AS (
    SELECT unnest(['bronze_balance', 'bronze_climate', 'silver_generation', 'silver_weather', 'mart'])
        AS name
)
SELECT name AS table_name, count(table_name) AS filas, count(DISTINCT fecha) AS dias,
       min(fecha) AS fecha_min, max(fecha) AS fecha_max
FROM dated_tables LEFT JOIN dates ON name = table_name GROUP BY name
UNION ALL SELECT 'silver_technologies', count(*), NULL, NULL, NULL FROM silver_technologies
UNION ALL SELECT 'silver_stations', count(*), NULL, NULL, NULL FROM silver_stations
