WITH days AS (
    SELECT *, weather - avg(weather) OVER same_month AS weather_anomaly,
           mwh - avg(mwh) OVER same_month AS mwh_anomaly
    FROM ${zone_pairs}
    WINDOW same_month AS (PARTITION BY zone_id, pair_name, year(fecha), month(fecha))
)
SELECT d.zone_id, d.pair_name, lag_days, count(d.mwh + e.weather) AS dias,
       if(dias >= 3, nullif(corr(d.mwh, e.weather), 'NaN'), NULL) AS correlation,
       if(dias >= 3, nullif(corr(round(d.mwh_anomaly, 10), round(e.weather_anomaly, 10)), 'NaN'),
          NULL) AS anomaly_correlation
FROM (SELECT *, unnest(range(8))::INT AS lag_days FROM days) d
LEFT JOIN days e ON e.zone_id = d.zone_id AND e.pair_name = d.pair_name
                AND e.fecha = d.fecha - lag_days
GROUP BY 1, 2, 3
