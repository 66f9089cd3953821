WITH known AS (
    SELECT estacion_id, fecha, temperatura_media_c AS t FROM silver_weather WHERE t IS NOT NULL
), days AS (
    SELECT estacion_id,
           unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM known GROUP BY estacion_id
)
SELECT d.estacion_id, d.fecha, p.fecha AS previous_date, n.fecha AS next_date,
       round(p.t + (n.t - p.t) * (d.fecha - p.fecha) / (n.fecha - p.fecha), 9) AS temperatura_media_c,
       EXISTS (FROM silver_weather w WHERE w.estacion_id = d.estacion_id AND w.fecha = d.fecha)
           AS had_row
FROM days d
ASOF JOIN known p ON p.estacion_id = d.estacion_id AND d.fecha >= p.fecha
ASOF JOIN known n ON n.estacion_id = d.estacion_id AND d.fecha <= n.fecha
WHERE p.fecha < d.fecha
