-- The technology dimension of the rows in "balance".
SELECT technology_id AS tecnologia_id, technology_title AS tecnologia_nombre,
       group_id AS grupo_energia_id, group_title AS grupo_energia_nombre,
       group_id = 'Renovable' AS es_renovable, group_id = 'Almacenamiento' AS es_almacenamiento
FROM ${dated_balance}
WHERE NOT is_composite
QUALIFY row_number() OVER (
    PARTITION BY technology_id
    ORDER BY own_date DESC NULLS LAST, source_file DESC, datetime DESC NULLS LAST, row_id DESC) = 1
