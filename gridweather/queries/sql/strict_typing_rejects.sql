WITH climate AS (FROM bronze_climate), fields AS (
    SELECT row_id, source_file,
           unnest(['tmed', 'tmin', 'tmax', 'prec', 'velmedia', 'racha', 'sol']) AS field_name,
           'double' AS target_type,
           unnest([tmed, tmin, tmax, prec, velmedia, racha, sol]) AS raw_value,
           unnest(decimals) IS NULL AS lost
    FROM ${typed_climate}
    UNION ALL
    SELECT row_id, source_file, unnest(['altitud', 'hrmedia', 'hrmin', 'hrmax']), 'int',
           unnest([altitud, hrmedia, hrmin, hrmax]), unnest(wholes) IS NULL
    FROM ${typed_climate}
    UNION ALL
    SELECT row_id, source_file, 'fecha', 'date', fecha, own_date IS NULL FROM ${dated_climate}
)
SELECT DISTINCT row_id, field_name, target_type, raw_value, source_file
FROM fields WHERE lost AND raw_value IS NOT NULL
