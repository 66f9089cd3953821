WITH mart AS ${daily_mart}
SELECT fecha, 'additive' AS check_name,
       generacion_pura_mwh - generacion_renovable_mwh - generacion_no_renovable_mwh AS observed
FROM mart WHERE abs(observed) > 0.001
UNION ALL
SELECT fecha, 'share_range', porcentaje_renovable FROM mart
WHERE porcentaje_renovable IS NULL OR porcentaje_renovable NOT BETWEEN 0 AND 1
UNION ALL
SELECT fecha, 'not_null_' || measure, NULL
FROM mart UNPIVOT INCLUDE NULLS (value FOR measure IN (
    generacion_pura_mwh, generacion_renovable_mwh, generacion_no_renovable_mwh,
    porcentaje_renovable, temperatura_media_espana_c, num_estaciones))
WHERE value IS NULL
