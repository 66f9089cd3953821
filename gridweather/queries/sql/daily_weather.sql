WITH weather AS (FROM silver_weather) FROM ${weather_days}
