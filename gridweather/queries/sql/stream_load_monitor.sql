SELECT split_part(source_file, '/', 1) AS zone_id,
       make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS filas,
       filas - count(fecha) AS fecha_nulls, filas - count(indicativo) AS indicativo_nulls,
       filas - count(tmed) AS tmed_nulls, filas - count(prec) AS prec_nulls,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM bronze_climate) GROUP BY 1, 2
