SELECT nullif(corr(generacion_eolica_mwh, velocidad_media_viento), 'NaN') AS corr_eolica_viento,
       nullif(corr(generacion_solar_fotovoltaica_mwh, horas_sol_media), 'NaN') AS corr_solar_sol,
       nullif(corr(generacion_pura_mwh, temperatura_media_espana_c), 'NaN')
           AS corr_generacion_temperatura
FROM ${daily_mart}
