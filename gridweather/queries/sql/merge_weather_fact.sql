SELECT * EXCLUDE (run) REPLACE (arg_min(loaded_at, run) OVER same_key AS loaded_at),
       CASE WHEN count(*) OVER same_key = 2 THEN 'updated'
            WHEN run = 1 THEN 'inserted' ELSE 'kept' END AS merge_action
FROM (SELECT *, 0 AS run FROM silver_weather UNION ALL SELECT *, 1 FROM ${build_climate_silver})
WINDOW same_key AS (PARTITION BY fecha, estacion_id)
QUALIFY run = max(run) OVER same_key
