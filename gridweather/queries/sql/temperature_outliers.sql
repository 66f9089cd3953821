WITH compared AS (
    SELECT fecha, estacion_id, split_part(source_file, '/', 1) AS zone_id, temperatura_media_c,
           median(temperatura_media_c) OVER zone_day AS zone_median_c
    FROM silver_weather WHERE temperatura_media_c IS NOT NULL
    WINDOW zone_day AS (PARTITION BY split_part(source_file, '/', 1), fecha)
    QUALIFY count(*) OVER zone_day >= 3
), offsets AS (
    SELECT estacion_id, median(temperatura_media_c - zone_median_c) AS usual
    FROM compared GROUP BY estacion_id
)
SELECT compared.*, round(usual, 6) AS station_offset_c,
       round(temperatura_media_c - zone_median_c - usual, 6) AS residual_c
FROM compared JOIN offsets USING (estacion_id) WHERE abs(residual_c) > 10
