WITH days AS (
    SELECT DISTINCT key_id AS estacion_id, own_date FROM ${bronze_keys}
    WHERE table_name = 'bronze_climate' AND key_id IS NOT NULL AND own_date IS NOT NULL
), gaps AS (
    SELECT *, own_date - lag(own_date) OVER (PARTITION BY estacion_id ORDER BY own_date) - 1 AS gap
    FROM days
)
SELECT estacion_id, min(own_date) AS first_day, max(own_date) AS last_day,
       count(*)::INT AS reported_days, coalesce(max(gap), 0)::INT AS longest_gap_days,
       (max(max(own_date)) OVER () - last_day)::INT AS silent_days, silent_days >= 14 AS is_silent
FROM gaps GROUP BY estacion_id
