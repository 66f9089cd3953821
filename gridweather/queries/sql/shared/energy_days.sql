-- The daily sums of the facts in "energy", which carry their technology's group and name.
SELECT fecha,
       sum(if(grupo_energia_id IN ('Renovable', 'No-Renovable'), generacion_mwh, 0))
           AS generacion_pura_mwh,
       sum(if(grupo_energia_id = 'Renovable', generacion_mwh, 0)) AS generacion_renovable_mwh,
       sum(if(grupo_energia_id = 'No-Renovable', generacion_mwh, 0)) AS generacion_no_renovable_mwh,
       sum(if(grupo_energia_id = 'Almacenamiento', generacion_mwh, 0)) AS saldo_almacenamiento_mwh,
       sum(if(grupo_energia_id = 'Demanda', generacion_mwh, 0)) AS saldo_intercambios_mwh,
       sum(if(tecnologia_nombre = 'Eólica', generacion_mwh, 0)) AS generacion_eolica_mwh,
       sum(if(tecnologia_nombre = 'Solar fotovoltaica', generacion_mwh, 0))
           AS generacion_solar_fotovoltaica_mwh,
       generacion_renovable_mwh / nullif(generacion_pura_mwh, 0) AS porcentaje_renovable
FROM energy GROUP BY fecha
