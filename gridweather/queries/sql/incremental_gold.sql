WITH generation_versions AS (
    SELECT *, false AS is_new FROM silver_generation
    UNION ALL
    SELECT *, true FROM ${build_generation_silver}
    WHERE fecha IS NOT NULL AND tecnologia_id IS NOT NULL
), weather_versions AS (
    SELECT *, false AS is_new FROM silver_weather
    UNION ALL
    SELECT *, true FROM ${build_climate_silver} WHERE fecha IS NOT NULL AND estacion_id IS NOT NULL
), energy AS (
    FROM generation_versions LEFT JOIN silver_technologies USING (tecnologia_id)
    QUALIFY is_new = max(is_new) OVER (PARTITION BY fecha, tecnologia_id)
), weather AS (
    FROM weather_versions QUALIFY is_new = max(is_new) OVER (PARTITION BY fecha, estacion_id)
)
SELECT *, CASE
    WHEN fecha NOT IN (SELECT fecha FROM silver_generation
                       INTERSECT SELECT fecha FROM silver_weather) THEN 'added'
    WHEN fecha IN (SELECT fecha FROM energy WHERE is_new
                   UNION SELECT fecha FROM weather WHERE is_new) THEN 'rebuilt'
    ELSE 'kept' END AS row_state
FROM ${energy_days} JOIN ${weather_days} USING (fecha)
