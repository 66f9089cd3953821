-- Run 0 is the stored state. After a merge a key has its latest run's values and its first load time.
WITH runs (run, last_day, loaded_at) AS (
    VALUES (1, DATE '2024-12-31', TIMESTAMPTZ '2025-01-03 07:00:00+00'),
           (2, DATE '2025-01-07', TIMESTAMPTZ '2025-01-10 07:00:00+00')
), arrivals AS (
    SELECT *, 0 AS run FROM bronze_climate
    UNION ALL BY NAME
    SELECT c.*, run, loaded_at
    FROM ${climate_records} c JOIN runs ON requested_date BETWEEN last_day - 13 AND last_day
), bronze_after AS (
    SELECT a.* REPLACE (r.run AS run, first_value(a.loaded_at) OVER (
               PARTITION BY r.run, fecha, indicativo
               ORDER BY a.run, source_file DESC, row_id DESC) AS loaded_at),
           last_day
    FROM arrivals a JOIN runs r ON a.run <= r.run
    QUALIFY row_number() OVER (
        PARTITION BY r.run, fecha, indicativo
        ORDER BY a.run DESC, source_file DESC, row_id DESC) = 1
), in_window AS (
    WITH climate AS (FROM bronze_after)
    SELECT * EXCLUDE (own_date) FROM ${dated_climate}
    WHERE own_date BETWEEN last_day - 13 AND last_day
), facts AS (
    SELECT *, 0 AS run FROM silver_weather
    UNION ALL (WITH climate AS (FROM in_window WHERE run = 1) SELECT *, 1 FROM ${weather_fact})
    UNION ALL (WITH climate AS (FROM in_window WHERE run = 2) SELECT *, 2 FROM ${weather_fact})
), dimensions AS (
    SELECT *, 0 AS run FROM silver_stations
    UNION ALL (WITH climate AS (FROM in_window WHERE run = 1) SELECT *, 1 FROM ${stations})
    UNION ALL (WITH climate AS (FROM in_window WHERE run = 2) SELECT *, 2 FROM ${stations})
)
SELECT f.* EXCLUDE (run) REPLACE (arg_min(loaded_at, f.run) OVER same_key AS loaded_at),
       d.* EXCLUDE (estacion_id, run)
FROM facts f
LEFT JOIN (FROM dimensions QUALIFY run = max(run) OVER (PARTITION BY estacion_id)) d
    ON f.estacion_id IS NOT DISTINCT FROM d.estacion_id
WINDOW same_key AS (PARTITION BY fecha, f.estacion_id)
QUALIFY f.run = max(f.run) OVER same_key
