WITH degrees AS (
    SELECT split_part(source_file, '/', 1) AS zone_id, fecha,
           avg(greatest(18 - temperatura_media_c, 0)) AS heating,
           avg(greatest(temperatura_media_c - 18, 0)) AS cooling
    FROM silver_weather WHERE temperatura_media_c IS NOT NULL GROUP BY ALL
)
SELECT zone_id, date_trunc('month', fecha)::DATE AS month_start, count(*)::INT AS dias,
       sum(heating) AS heating_degree_days, sum(cooling) AS cooling_degree_days,
       sum(generacion_pura_mwh) AS generacion_pura_mwh
FROM ${zone_daily_mart} JOIN degrees USING (zone_id, fecha)
WHERE generacion_pura_mwh IS NOT NULL
GROUP BY ALL
