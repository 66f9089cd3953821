WITH climate AS (FROM bronze_climate) FROM ${weather_fact}
