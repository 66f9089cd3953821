SELECT column_name, count(*) AS filas, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (fecha))::DOUBLE FROM ${daily_mart})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
