WITH balance AS (FROM bronze_balance), days AS (
    SELECT technology_id AS tecnologia_id, own_date,
           [technology_title, group_id, group_title] AS attributes
    FROM ${dated_balance}
    WHERE NOT is_composite AND technology_id IS NOT NULL AND own_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY technology_id, own_date
                               ORDER BY source_file DESC, datetime DESC, row_id DESC) = 1
), starts AS (
    SELECT *, row_number() OVER by_date AS position,
           count(*) OVER (PARTITION BY tecnologia_id) AS all_days
    FROM days
    WINDOW by_date AS (PARTITION BY tecnologia_id ORDER BY own_date)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER by_date
)
SELECT tecnologia_id, (row_number() OVER by_date)::INT AS version_no,
       attributes[1] AS tecnologia_nombre, attributes[2] AS grupo_energia_id,
       attributes[3] AS grupo_energia_nombre,
       own_date AS valid_from, lead(own_date) OVER by_date AS valid_to,
       coalesce(lead(position) OVER by_date, all_days + 1) - position AS observed_days
FROM starts
WINDOW by_date AS (PARTITION BY tecnologia_id ORDER BY own_date)
