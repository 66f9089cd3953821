-- The generation fact of the rows in "balance".
SELECT own_date AS fecha, technology_id AS tecnologia_id, value AS generacion_mwh,
       percentage AS porcentaje_grupo, source_file, loaded_at
FROM ${dated_balance}
WHERE NOT is_composite
QUALIFY row_number() OVER (
    PARTITION BY own_date, technology_id
    ORDER BY source_file DESC, datetime DESC NULLS LAST, row_id DESC) = 1
