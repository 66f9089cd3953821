WITH mart AS ${zone_daily_mart}, history AS (
    SELECT d.zone_id, d.fecha, e.generacion_renovable_mwh AS renewable,
           e.generacion_pura_mwh AS total, d.fecha - e.fecha < 30 AS recent,
           year(d.fecha) = year(e.fecha) AS same_year
    FROM mart d LEFT JOIN mart e ON e.zone_id = d.zone_id AND e.fecha <= d.fecha
        AND e.generacion_renovable_mwh IS NOT NULL AND e.generacion_pura_mwh IS NOT NULL
)
SELECT zone_id, fecha, (count(*) FILTER (recent))::INT AS days_30,
       sum(renewable) FILTER (recent) / nullif(sum(total) FILTER (recent), 0) AS share_30,
       (count(*) FILTER (same_year))::INT AS days_ytd,
       sum(renewable) FILTER (same_year) / nullif(sum(total) FILTER (same_year), 0) AS share_ytd
FROM history GROUP BY zone_id, fecha
