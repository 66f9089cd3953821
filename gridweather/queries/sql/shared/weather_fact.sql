-- The weather fact of the rows in "climate".
SELECT own_date AS fecha, indicativo AS estacion_id, decimals[1] AS temperatura_media_c,
       decimals[2] AS temperatura_minima_c, decimals[3] AS temperatura_maxima_c,
       decimals[4] AS precipitacion_mm, decimals[5] AS velocidad_media_viento,
       decimals[6] AS racha_maxima_viento, dir AS direccion_viento, wholes[2] AS humedad_media_pct,
       wholes[3] AS humedad_minima_pct, wholes[4] AS humedad_maxima_pct, decimals[7] AS horas_sol,
       source_file, loaded_at
FROM ${station_days}
