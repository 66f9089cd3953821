-- Each zone day's three pairs of weather and output.
SELECT zone_id, fecha,
       unnest(['eolica_viento', 'solar_sol', 'generacion_temperatura']) AS pair_name,
       unnest([velocidad_media_viento, horas_sol_media, temperatura_media_c]) AS weather,
       unnest([generacion_eolica_mwh, generacion_solar_fotovoltaica_mwh, generacion_pura_mwh]) AS mwh
FROM ${zone_daily_mart}
