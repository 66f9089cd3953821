WITH days AS (
    SELECT *, min(raw_date) FILTER (outcome = 'failed') OVER (PARTITION BY request_id) AS stopped_on
    FROM ${request_days}
), runs AS (
    SELECT *, stopped_on IS NULL OR raw_date < stopped_on AS reached,
           is_listed OR (reached AND outcome = 'downloaded') AS is_stored
    FROM days
)
SELECT request_id, stopped_on,
       count(*) FILTER (reached AND outcome = 'skipped') AS first_skipped,
       count(*) FILTER (reached AND outcome = 'downloaded') AS first_downloaded,
       count(*) FILTER (is_stored) AS restart_skipped,
       count(*) FILTER (NOT is_stored AND is_usable) AS restart_downloaded,
       count(*) FILTER (NOT is_stored AND NOT is_usable) AS restart_failed
FROM runs GROUP BY ALL
