WITH bounds AS (
    SELECT source, dataset, lag_days, max(raw_date) AS latest_day,
           coalesce(max(raw_date) + 1, bootstrap_date) AS first_day,
           DATE '2025-01-10' - lag_days AS last_day
    FROM feeds LEFT JOIN ${raw_inventory} USING (source, dataset)
    GROUP BY source, dataset, lag_days, bootstrap_date
)
SELECT source, dataset,
       CASE WHEN lag_days < 0 THEN 'invalid_lag' WHEN first_day IS NULL THEN 'no_bootstrap'
            WHEN first_day > last_day THEN 'up_to_date' ELSE 'pending' END AS status,
       latest_day,
       if(status = 'pending', first_day, NULL) AS start_date,
       if(status = 'pending', last_day, NULL) AS end_date
FROM bounds
