-- The climate rows that the daily run takes from bronze to silver.
WITH climate AS ${daily_climate_bronze}
SELECT * EXCLUDE (own_date) FROM ${dated_climate}
WHERE own_date BETWEEN window_end - 13 AND window_end
