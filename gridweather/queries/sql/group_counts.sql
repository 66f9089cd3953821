SELECT breakdown, group_value, count(*) AS filas
FROM (
    SELECT 'balance_file' AS breakdown, source_file AS group_value FROM bronze_balance
    UNION ALL SELECT 'climate_file', source_file FROM bronze_climate
    UNION ALL SELECT 'composite_flag', is_composite::VARCHAR FROM bronze_balance
    UNION ALL SELECT 'generation_day', fecha::VARCHAR FROM silver_generation
    UNION ALL SELECT 'weather_day', fecha::VARCHAR FROM silver_weather
    UNION ALL SELECT 'energy_group', grupo_energia_nombre FROM silver_technologies
)
GROUP BY ALL
