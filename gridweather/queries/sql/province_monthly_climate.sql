SELECT provincia, date_trunc('month', fecha)::DATE AS month_start, count(*) AS filas,
       count(DISTINCT estacion_id) AS num_estaciones,
       avg(temperatura_media_c) AS temperatura_media_c,
       avg(precipitacion_mm) AS precipitacion_media_mm,
       avg(velocidad_media_viento) AS velocidad_media_viento, avg(horas_sol) AS horas_sol_media,
       max(temperatura_maxima_c) AS hottest_c,
       first(fecha ORDER BY temperatura_maxima_c DESC, fecha)
           FILTER (temperatura_maxima_c IS NOT NULL) AS hottest_date,
       first(estacion_id ORDER BY temperatura_maxima_c DESC, fecha, estacion_id)
           FILTER (temperatura_maxima_c IS NOT NULL) AS hottest_station
FROM silver_weather LEFT JOIN silver_stations USING (estacion_id)
GROUP BY 1, 2
