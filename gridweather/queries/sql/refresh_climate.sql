WITH climate AS (SELECT *, TIMESTAMPTZ '2025-01-10 07:00:00+00' AS loaded_at FROM ${climate_records})
SELECT f.*, d.* EXCLUDE (estacion_id)
FROM ${weather_fact} f LEFT JOIN ${stations} d ON f.estacion_id IS NOT DISTINCT FROM d.estacion_id
