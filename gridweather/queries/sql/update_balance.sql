-- Run 0 is the stored state. After a merge a key has its latest run's values and its first load time.
WITH runs (run, last_day, loaded_at) AS (
    VALUES (1, DATE '2025-01-02', TIMESTAMPTZ '2025-01-03 07:00:00+00'),
           (2, DATE '2025-01-09', TIMESTAMPTZ '2025-01-10 07:00:00+00')
), arrivals AS (
    SELECT *, 0 AS run FROM bronze_balance
    UNION ALL BY NAME
    SELECT e.*, run, loaded_at
    FROM ${balance_entries} e JOIN runs ON requested_date BETWEEN last_day - 13 AND last_day
    WHERE payload_id IN (SELECT payload_id FROM ${documents})
), bronze_after AS (
    SELECT a.* REPLACE (r.run AS run, first_value(a.loaded_at) OVER (
               PARTITION BY r.run, source_file, technology_id, datetime
               ORDER BY a.run, row_id DESC) AS loaded_at),
           last_day
    FROM arrivals a JOIN runs r ON a.run <= r.run
    QUALIFY row_number() OVER (
        PARTITION BY r.run, source_file, technology_id, datetime
        ORDER BY a.run DESC, row_id DESC) = 1
), in_window AS (
    WITH balance AS (FROM bronze_after)
    SELECT * EXCLUDE (own_date) FROM ${dated_balance}
    WHERE own_date BETWEEN last_day - 13 AND last_day
), facts AS (
    SELECT *, 0 AS run FROM silver_generation
    UNION ALL (WITH balance AS (FROM in_window WHERE run = 1) SELECT *, 1 FROM ${generation_fact})
    UNION ALL (WITH balance AS (FROM in_window WHERE run = 2) SELECT *, 2 FROM ${generation_fact})
), dimensions AS (
    SELECT *, 0 AS run FROM silver_technologies
    UNION ALL (WITH balance AS (FROM in_window WHERE run = 1) SELECT *, 1 FROM ${technologies})
    UNION ALL (WITH balance AS (FROM in_window WHERE run = 2) SELECT *, 2 FROM ${technologies})
)
SELECT f.* EXCLUDE (run) REPLACE (arg_min(loaded_at, f.run) OVER same_key AS loaded_at),
       d.* EXCLUDE (tecnologia_id, run)
FROM facts f
LEFT JOIN (FROM dimensions QUALIFY run = max(run) OVER (PARTITION BY tecnologia_id)) d
    ON f.tecnologia_id IS NOT DISTINCT FROM d.tecnologia_id
WINDOW same_key AS (PARTITION BY fecha, f.tecnologia_id)
QUALIFY f.run = max(f.run) OVER same_key
