WITH climate AS (FROM bronze_climate), days AS (
    SELECT indicativo AS estacion_id, own_date, nombre, provincia, wholes[1] AS altitud_metros,
           row_number() OVER (PARTITION BY indicativo ORDER BY own_date) AS day_no,
           count(*) OVER (PARTITION BY indicativo) AS all_days
    FROM ${station_days} WHERE own_date IS NOT NULL AND indicativo IS NOT NULL
), starts AS (
    FROM days
    WINDOW by_date AS (PARTITION BY estacion_id ORDER BY own_date)
    QUALIFY day_no = 1 OR nombre IS DISTINCT FROM lag(nombre) OVER by_date
         OR provincia IS DISTINCT FROM lag(provincia) OVER by_date
         OR altitud_metros IS DISTINCT FROM lag(altitud_metros) OVER by_date
)
SELECT estacion_id, (row_number() OVER by_date)::INT AS version_no, nombre AS estacion_nombre,
       provincia, altitud_metros, own_date AS valid_from, lead(own_date) OVER by_date AS valid_to,
       coalesce(lead(day_no) OVER by_date, all_days + 1) - day_no AS observed_days
FROM starts
WINDOW by_date AS (PARTITION BY estacion_id ORDER BY own_date)
