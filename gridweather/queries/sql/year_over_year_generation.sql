WITH months AS (
    SELECT tecnologia_id, date_trunc('month', fecha)::DATE AS month_start, count(*)::INT AS dias,
           avg(generacion_mwh) AS mean_mwh
    FROM silver_generation WHERE generacion_mwh IS NOT NULL GROUP BY ALL
)
SELECT m.tecnologia_id, m.month_start, tecnologia_nombre, m.dias, m.mean_mwh,
       p.dias AS prior_dias, p.mean_mwh AS prior_mean_mwh,
       if(round(p.mean_mwh, 6) <> 0, m.mean_mwh / p.mean_mwh, NULL) AS ratio_to_prior
FROM months m
LEFT JOIN silver_technologies t ON t.tecnologia_id = m.tecnologia_id
LEFT JOIN months p ON p.tecnologia_id = m.tecnologia_id
                  AND p.month_start = m.month_start - INTERVAL 1 YEAR
