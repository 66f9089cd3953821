WITH broken AS (
    SELECT fecha, estacion_id, list(rule_name) AS rules FROM ${implausible_readings} GROUP BY ALL
), weather AS (
    SELECT fecha, estacion_id,
           if('temperature_order' IN rules, NULL, temperatura_media_c) AS temperatura_media_c,
           if('temperature_order' IN rules, NULL, temperatura_minima_c) AS temperatura_minima_c,
           if('temperature_order' IN rules, NULL, temperatura_maxima_c) AS temperatura_maxima_c,
           if('negative_rain' IN rules, NULL, precipitacion_mm) AS precipitacion_mm,
           if('gust_below_mean' IN rules, NULL, velocidad_media_viento) AS velocidad_media_viento,
           if('gust_below_mean' IN rules, NULL, racha_maxima_viento) AS racha_maxima_viento,
           if('sun_range' IN rules, NULL, horas_sol) AS horas_sol
    FROM silver_weather LEFT JOIN broken USING (fecha, estacion_id)
)
FROM ${weather_days}
