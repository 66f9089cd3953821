FROM (
    SELECT fecha, estacion_id, unnest([
        if(temperatura_minima_c > temperatura_media_c OR temperatura_minima_c > temperatura_maxima_c
           OR temperatura_media_c > temperatura_maxima_c, 'temperature_order', NULL),
        if(precipitacion_mm < 0, 'negative_rain', NULL),
        if(racha_maxima_viento < velocidad_media_viento, 'gust_below_mean', NULL),
        if(humedad_media_pct NOT BETWEEN 0 AND 100 OR humedad_minima_pct NOT BETWEEN 0 AND 100
           OR humedad_maxima_pct NOT BETWEEN 0 AND 100, 'humidity_range', NULL),
        if(horas_sol < 0 OR horas_sol > 24, 'sun_range', NULL)
    ]) AS rule_name, source_file
    FROM silver_weather
)
WHERE rule_name IS NOT NULL
