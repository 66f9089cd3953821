WITH energy AS (
    SELECT split_part(source_file, '/', 1) AS zone_id, fecha,
           sum(if(grupo_energia_id IN ('Renovable', 'No-Renovable'), generacion_mwh, 0))
               AS generacion_pura_mwh,
           sum(if(grupo_energia_id = 'Renovable', generacion_mwh, 0)) AS generacion_renovable_mwh,
           sum(if(tecnologia_nombre = 'Eólica', generacion_mwh, 0)) AS generacion_eolica_mwh,
           sum(if(tecnologia_nombre = 'Solar fotovoltaica', generacion_mwh, 0))
               AS generacion_solar_fotovoltaica_mwh,
           generacion_renovable_mwh / nullif(generacion_pura_mwh, 0) AS porcentaje_renovable
    FROM silver_generation LEFT JOIN silver_technologies USING (tecnologia_id)
    GROUP BY 1, 2
), weather AS (
    SELECT split_part(source_file, '/', 1) AS zone_id, fecha,
           avg(temperatura_media_c) AS temperatura_media_c,
           avg(precipitacion_mm) AS precipitacion_media_mm,
           avg(velocidad_media_viento) AS velocidad_media_viento,
           avg(horas_sol) AS horas_sol_media, count(DISTINCT estacion_id) AS num_estaciones
    FROM silver_weather GROUP BY 1, 2
)
FROM energy JOIN weather USING (zone_id, fecha)
