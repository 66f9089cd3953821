-- The failures of every check on "technologies", "generation", "stations", "weather" and their mart.
WITH energy AS (FROM generation LEFT JOIN technologies USING (tecnologia_id)),
     mart AS (FROM ${energy_days} JOIN ${weather_days} USING (fecha))
SELECT 'technologies' AS table_name,
       unnest(['not_null_tecnologia_id', 'unique_tecnologia_id']) AS check_name,
       unnest([count(*) - count(tecnologia_id), count(DISTINCT tecnologia_id) FILTER (n > 1)])
           AS failures
FROM (SELECT *, count(*) OVER (PARTITION BY tecnologia_id) AS n FROM technologies)
UNION ALL
SELECT 'stations', unnest(['not_null_estacion_id', 'unique_estacion_id']),
       unnest([count(*) - count(estacion_id), count(DISTINCT estacion_id) FILTER (n > 1)])
FROM (SELECT *, count(*) OVER (PARTITION BY estacion_id) AS n FROM stations)
UNION ALL
SELECT 'generation', unnest(['not_null_fecha', 'not_null_tecnologia_id']),
       count(*) - unnest([count(fecha), count(tecnologia_id)])
FROM generation
UNION ALL
SELECT 'weather', unnest(['not_null_fecha', 'not_null_estacion_id']),
       count(*) - unnest([count(fecha), count(estacion_id)])
FROM weather
UNION ALL
SELECT 'mart',
       'not_null_' || unnest(['fecha', 'generacion_pura_mwh', 'generacion_renovable_mwh',
                              'generacion_no_renovable_mwh', 'porcentaje_renovable',
                              'temperatura_media_espana_c', 'num_estaciones']),
       count(*) - unnest([count(fecha), count(generacion_pura_mwh), count(generacion_renovable_mwh),
                          count(generacion_no_renovable_mwh), count(porcentaje_renovable),
                          count(temperatura_media_espana_c), count(num_estaciones)])
FROM mart
UNION ALL
SELECT 'mart', unnest(['unique_fecha', 'additive', 'share_range']), unnest([
    count(DISTINCT fecha) FILTER (n > 1),
    count(*) FILTER (
        abs(generacion_pura_mwh - generacion_renovable_mwh - generacion_no_renovable_mwh) > 0.001),
    count(*) - count(*) FILTER (porcentaje_renovable BETWEEN 0 AND 1)
])
FROM (SELECT *, count(*) OVER (PARTITION BY fecha) AS n FROM mart)
