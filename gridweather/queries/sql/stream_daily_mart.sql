WITH balance AS (FROM bronze_balance), energy AS (
    SELECT own_date AS fecha, value AS generacion_mwh, group_id AS grupo_energia_id,
           technology_title AS tecnologia_nombre
    FROM ${dated_balance} WHERE NOT is_composite AND technology_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY own_date, technology_id ORDER BY source_file DESC, datetime DESC, row_id DESC) = 1
), weather AS (
    FROM ${build_climate_silver} WHERE estacion_id IS NOT NULL
)
FROM ${energy_days} JOIN ${weather_days} USING (fecha)
