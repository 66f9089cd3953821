SELECT f.* REPLACE (first_load AS loaded_at)
FROM ${build_climate_silver} f
JOIN (SELECT own_date, key_id, min(loaded_at) AS first_load FROM ${bronze_keys}
      WHERE table_name = 'bronze_climate' GROUP BY ALL) ON own_date = fecha AND key_id = estacion_id
