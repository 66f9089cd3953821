SELECT relation, orphan_key, count(*) AS filas, min(fecha) AS fecha_min, max(fecha) AS fecha_max
FROM (
    SELECT 'generation_technology' AS relation, tecnologia_id AS orphan_key, fecha
    FROM silver_generation ANTI JOIN silver_technologies USING (tecnologia_id)
    UNION ALL SELECT 'weather_station', estacion_id, fecha
    FROM silver_weather ANTI JOIN silver_stations USING (estacion_id)
    UNION ALL SELECT 'generation_calendar', fecha::VARCHAR, fecha
    FROM silver_generation ANTI JOIN silver_weather USING (fecha)
    UNION ALL SELECT 'weather_calendar', fecha::VARCHAR, fecha
    FROM silver_weather ANTI JOIN silver_generation USING (fecha)
)
GROUP BY ALL
