WITH on_time AS (
    SELECT row_id FROM ${bronze_keys}
    WHERE table_name = 'bronze_climate' AND make_timestamp(epoch_us(loaded_at))::DATE <= own_date + 3
), first_view AS (
    WITH climate AS (FROM bronze_climate SEMI JOIN on_time USING (row_id)) FROM ${weather_fact}
)
SELECT fecha, count(a.source_file) AS first_stations, count(*) AS final_stations,
       count(a.source_file) FILTER (a.temperatura_media_c IS DISTINCT FROM z.temperatura_media_c)
           AS corrected_stations,
       avg(a.temperatura_media_c) AS first_mean_c, avg(z.temperatura_media_c) AS final_mean_c
FROM ${build_climate_silver} z LEFT JOIN first_view a USING (fecha, estacion_id)
WHERE fecha IS NOT NULL AND estacion_id IS NOT NULL
GROUP BY fecha
