-- The station dimension of the rows in "climate".
SELECT indicativo AS estacion_id, nombre AS estacion_nombre, provincia, wholes[1] AS altitud_metros
FROM ${typed_climate}
QUALIFY row_number() OVER (
    PARTITION BY indicativo
    ORDER BY own_date DESC NULLS LAST, source_file DESC, fecha DESC NULLS LAST, row_id DESC) = 1
