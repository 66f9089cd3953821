WITH energy AS (FROM ${daily_generation} LEFT JOIN ${daily_technologies} USING (tecnologia_id)),
     weather AS ${daily_weather_fact}
FROM ${energy_days} JOIN ${weather_days} USING (fecha)
WHERE NOT EXISTS (FROM energy WHERE tecnologia_id IS NULL)
  AND NOT EXISTS (FROM weather WHERE estacion_id IS NULL)
