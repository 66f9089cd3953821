-- The technology dimension after the daily run.
WITH balance AS ${daily_balance_window}
SELECT * EXCLUDE (run)
FROM (SELECT *, 0 AS run FROM silver_technologies UNION ALL SELECT *, 1 FROM ${technologies})
QUALIFY run = max(run) OVER (PARTITION BY tecnologia_id)
