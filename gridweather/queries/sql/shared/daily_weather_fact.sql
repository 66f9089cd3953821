-- The weather fact after the daily run.
WITH climate AS ${daily_climate_window}
SELECT * EXCLUDE (run) REPLACE (arg_min(loaded_at, run) OVER same_key AS loaded_at)
FROM (SELECT *, 0 AS run FROM silver_weather UNION ALL SELECT *, 1 FROM ${weather_fact})
WINDOW same_key AS (PARTITION BY fecha, estacion_id)
QUALIFY run = max(run) OVER same_key
