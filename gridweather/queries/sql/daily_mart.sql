FROM ${daily_energy} JOIN ${daily_weather} USING (fecha)
