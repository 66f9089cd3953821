SELECT DISTINCT table_name, row_id, source, own_date AS fecha,
       DATE '2025-01-03' - lag_days - 13 AS window_start, DATE '2025-01-03' - lag_days AS window_end
FROM ${bronze_keys}
JOIN feeds ON source = split_part(source_file, '/', 1) AND dataset = split_part(source_file, '/', 2)
WHERE lag_days >= 0 AND own_date BETWEEN window_start AND window_end
