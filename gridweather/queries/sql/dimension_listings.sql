SELECT listing, (row_number() OVER (
           PARTITION BY listing ORDER BY group_name NULLS FIRST, item_name NULLS FIRST, item_id
       ))::INT AS list_position,
       group_name, item_name, item_id
FROM (
    SELECT 'technologies' AS listing, grupo_energia_nombre AS group_name,
           tecnologia_nombre AS item_name, tecnologia_id AS item_id
    FROM silver_technologies
    UNION ALL SELECT 'stations', provincia, estacion_nombre, estacion_id FROM silver_stations
)
QUALIFY list_position <= 50
