WITH climate AS (FROM bronze_climate)
SELECT row_id, source_file, own_date AS fecha, indicativo, nombre, provincia, wholes[1] AS altitud,
       decimals[1] AS tmed, decimals[2] AS tmin, decimals[3] AS tmax, decimals[4] AS prec,
       decimals[5] AS velmedia, decimals[6] AS racha, dir,
       wholes[2] AS hrmedia, wholes[3] AS hrmin, wholes[4] AS hrmax, decimals[7] AS sol, loaded_at
FROM ${typed_climate}
