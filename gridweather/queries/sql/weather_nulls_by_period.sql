SELECT CASE grouping(fecha, anio) WHEN 1 THEN 'day' WHEN 2 THEN 'year' ELSE 'all' END AS grain,
       coalesce(fecha::VARCHAR, anio::VARCHAR, 'all') AS period_label,
       count(*) AS filas,
       count(*) - count(temperatura_media_c) AS temperatura_media_nulls,
       count(*) - count(precipitacion_mm) AS precipitacion_nulls,
       temperatura_media_nulls / nullif(filas, 0) AS temperatura_media_null_ratio,
       precipitacion_nulls / nullif(filas, 0) AS precipitacion_null_ratio
FROM (SELECT *, year(fecha) AS anio FROM silver_weather)
GROUP BY GROUPING SETS ((fecha), (anio), ())
