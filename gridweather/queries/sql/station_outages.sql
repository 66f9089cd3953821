WITH gaps AS (
    SELECT estacion_id, fecha + 1 AS outage_start,
           lead(fecha) OVER (PARTITION BY estacion_id ORDER BY fecha) - 1 AS outage_end
    FROM silver_weather QUALIFY outage_start <= outage_end
)
SELECT estacion_id, outage_start, outage_end, (outage_end - outage_start + 1)::INT AS missing_days,
       (missing_days - count(fecha))::INT AS feed_days
FROM gaps
LEFT JOIN (SELECT DISTINCT fecha FROM silver_weather) ON fecha BETWEEN outage_start AND outage_end
GROUP BY estacion_id, outage_start, outage_end
