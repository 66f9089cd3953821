WITH low_days AS (
    SELECT *, avg(mwh) OVER (PARTITION BY zone_id) AS normal
    FROM (SELECT *, generacion_eolica_mwh + generacion_solar_fotovoltaica_mwh AS mwh
          FROM ${zone_daily_mart})
    QUALIFY mwh < 0.6 * normal
), starts AS (
    SELECT zone_id, fecha AS start_date FROM low_days
    QUALIFY fecha - 1 IS DISTINCT FROM lag(fecha) OVER (PARTITION BY zone_id ORDER BY fecha)
)
SELECT d.zone_id, start_date, max(fecha) AS end_date, count(*)::INT AS dias,
       sum(normal - mwh) AS shortfall_mwh, avg(velocidad_media_viento) AS mean_wind,
       avg(horas_sol_media) AS mean_sun
FROM low_days d ASOF JOIN starts s ON d.zone_id = s.zone_id AND fecha >= start_date
GROUP BY ALL HAVING dias >= 3
