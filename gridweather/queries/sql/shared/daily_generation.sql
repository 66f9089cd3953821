-- The generation fact after the daily run.
WITH balance AS ${daily_balance_window}
SELECT * EXCLUDE (run) REPLACE (arg_min(loaded_at, run) OVER same_key AS loaded_at)
FROM (SELECT *, 0 AS run FROM silver_generation UNION ALL SELECT *, 1 FROM ${generation_fact})
WINDOW same_key AS (PARTITION BY fecha, tecnologia_id)
QUALIFY run = max(run) OVER same_key
