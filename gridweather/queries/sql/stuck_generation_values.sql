WITH marked AS (
    SELECT today.tecnologia_id, today.fecha, today.generacion_mwh,
           max(if(yesterday.fecha IS NULL, today.fecha, NULL))
               OVER (PARTITION BY today.tecnologia_id ORDER BY today.fecha) AS start_date
    FROM silver_generation today
    LEFT JOIN silver_generation yesterday
        ON yesterday.tecnologia_id = today.tecnologia_id AND yesterday.fecha = today.fecha - 1
        AND yesterday.generacion_mwh = today.generacion_mwh
)
SELECT tecnologia_id, generacion_mwh, start_date, max(fecha) AS end_date, count(*)::INT AS dias
FROM marked WHERE generacion_mwh <> 0
GROUP BY ALL HAVING dias >= 3
