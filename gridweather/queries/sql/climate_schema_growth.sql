WITH records AS (
    SELECT record, requested_date >= '2025-01-01' AS is_later, row_number() OVER (
        PARTITION BY fecha, indicativo
        ORDER BY requested_date >= '2025-01-01' DESC, source_file DESC, row_id DESC) = 1 AS survives
    FROM ${climate_records}
)
SELECT field_name, bool_and(is_later) AS added,
       count(record ->> field_name) FILTER (survives) AS filled_rows,
       (SELECT count(*) FROM records WHERE survives) AS total_rows
FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
GROUP BY field_name
