WITH mentions AS (
    SELECT 'raw' AS layer, path FROM raw_listing
    UNION ALL SELECT 'bronze', source_file FROM bronze_balance GROUP BY source_file, row_id
    UNION ALL SELECT 'bronze', source_file FROM bronze_climate GROUP BY source_file, row_id
    UNION ALL SELECT 'silver', source_file FROM silver_generation
    UNION ALL SELECT 'silver', source_file FROM silver_weather
), parsed AS (
    SELECT *, try_cast(p.y || '-' || p.m || '-' || p.d AS DATE) AS raw_date
    FROM (
        SELECT layer, regexp_extract(path,
            '^([^/]+)/([^/]+)/year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/data\.json$',
            ['source', 'dataset', 'y', 'm', 'd']) AS p
        FROM mentions
    )
), days AS (
    SELECT if(raw_date IS NULL, NULL, p.source) AS source,
           if(raw_date IS NULL, NULL, p.dataset) AS dataset, raw_date,
           count(*) FILTER (layer = 'raw') AS raw_files,
           count(*) FILTER (layer = 'bronze') AS bronze_rows,
           count(*) FILTER (layer = 'silver') AS silver_rows
    FROM parsed WHERE layer <> 'raw' OR raw_date IS NOT NULL GROUP BY ALL
)
SELECT days.*,
       CASE WHEN raw_files = 0 THEN 'no_raw_file' WHEN silver_rows > 0 THEN 'in_silver'
            WHEN bronze_rows > 0 THEN 'bronze_only' ELSE 'not_loaded' END AS status,
       if(lag_days < 0, NULL, raw_date < DATE '2025-01-10' - lag_days - 13) AS before_window
FROM days LEFT JOIN feeds USING (source, dataset)
