WITH facts AS (
    SELECT *, date_trunc('month', fecha)::DATE AS month_start
    FROM silver_generation JOIN silver_technologies USING (tecnologia_id)
    WHERE generacion_mwh IS NOT NULL AND grupo_energia_id IN ('Renovable', 'No-Renovable')
), mix AS (
    SELECT CASE grouping(month_start, grupo_energia_id, tecnologia_nombre)
               WHEN 0 THEN 'technology' WHEN 1 THEN 'group' WHEN 3 THEN 'month' ELSE 'total'
           END AS grain,
           month_start, grupo_energia_id, tecnologia_nombre,
           sum(generacion_mwh) AS generacion_mwh, count(*) AS filas
    FROM facts GROUP BY ROLLUP (month_start, grupo_energia_id, tecnologia_nombre) HAVING filas > 0
)
SELECT *, generacion_mwh / nullif(
    max(generacion_mwh) FILTER (grain = 'month') OVER (PARTITION BY month_start), 0
) AS share_of_month
FROM mix
