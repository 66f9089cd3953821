-- The typed row in "climate" that survives per day and station.
FROM ${typed_climate}
QUALIFY row_number() OVER (
    PARTITION BY own_date, indicativo
    ORDER BY source_file DESC, fecha DESC NULLS LAST, row_id DESC) = 1
