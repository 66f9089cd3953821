WITH peaks AS (
    SELECT tecnologia_id, year(fecha)::INT AS anio, (row_number() OVER (
               PARTITION BY tecnologia_id, year(fecha) ORDER BY generacion_mwh DESC, fecha
           ))::INT AS peak_rank,
           tecnologia_nombre, fecha, generacion_mwh, split_part(source_file, '/', 1) AS zone_id
    FROM silver_generation JOIN silver_technologies USING (tecnologia_id)
    WHERE es_renovable AND generacion_mwh IS NOT NULL
    QUALIFY peak_rank <= 3
), weather AS (
    SELECT split_part(source_file, '/', 1) AS zone_id, fecha,
           avg(velocidad_media_viento) AS velocidad_media_viento, avg(horas_sol) AS horas_sol_media,
           avg(temperatura_media_c) AS temperatura_media_c
    FROM silver_weather GROUP BY ALL
)
SELECT * EXCLUDE (zone_id) FROM peaks LEFT JOIN weather USING (zone_id, fecha)
