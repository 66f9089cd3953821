WITH reported AS (
    SELECT DISTINCT split_part(source_file, '/', 1) AS zone_id, fecha, true AS seen
    FROM silver_generation
), expected AS (
    SELECT zone_id, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM reported GROUP BY zone_id
)
SELECT fecha, count(seen) AS reporting_zones, count(*) - count(seen) AS missing_zones
FROM expected LEFT JOIN reported USING (zone_id, fecha)
GROUP BY fecha HAVING missing_zones > 0
