SELECT fecha, porcentaje_renovable, generacion_eolica_mwh, velocidad_media_viento,
       generacion_solar_fotovoltaica_mwh, horas_sol_media, temperatura_media_espana_c
FROM ${daily_mart} ORDER BY fecha
