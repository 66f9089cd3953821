WITH stamped AS (
    SELECT 'bronze_balance' AS table_name, loaded_at FROM ${daily_balance_bronze}
    UNION ALL SELECT 'bronze_climate', loaded_at FROM ${daily_climate_bronze}
    UNION ALL SELECT 'generation', loaded_at FROM ${daily_generation}
    UNION ALL SELECT 'weather', loaded_at FROM ${daily_weather_fact}
), dimensions AS (
    SELECT 'technologies' AS table_name, tecnologia_id FROM ${daily_technologies}
    UNION SELECT 'stations', estacion_id FROM silver_stations
    UNION SELECT 'stations', indicativo FROM ${daily_climate_window}
)
SELECT table_name,
       CASE table_name WHEN 'generation' THEN (SELECT count(*) FROM silver_generation)
                       WHEN 'weather' THEN (SELECT count(*) FROM silver_weather)
                       ELSE count(*) END AS rows_at_stop,
       count(*) AS rows_at_end,
       count(*) FILTER (loaded_at = TIMESTAMPTZ '2025-01-10 07:00:00+00') AS first_run_rows,
       count(*) FILTER (loaded_at = TIMESTAMPTZ '2025-01-10 09:00:00+00') AS restart_rows
FROM stamped GROUP BY table_name
UNION ALL SELECT table_name, count(*), count(*), NULL, NULL FROM dimensions GROUP BY table_name
UNION ALL SELECT unnest(['mart', 'calendar']), 0, count(*), NULL, NULL FROM ${daily_run}
