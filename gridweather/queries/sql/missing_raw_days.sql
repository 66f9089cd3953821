WITH stored AS ${raw_inventory}, marks AS (
    SELECT source, dataset, min(raw_date) AS earliest, max(raw_date) AS latest
    FROM stored GROUP BY ALL
), expected AS (
    SELECT source, dataset, latest, unnest(generate_series(
        coalesce(bootstrap_date, earliest), DATE '2025-01-10' - lag_days, INTERVAL 1 DAY
    ))::DATE AS raw_date
    FROM feeds LEFT JOIN marks USING (source, dataset) WHERE lag_days >= 0
)
SELECT source, dataset, raw_date AS missing_date, if(raw_date < latest, 'hole', 'pending') AS kind
FROM expected ANTI JOIN stored USING (source, dataset, raw_date)
