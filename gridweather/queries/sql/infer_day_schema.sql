WITH leaves AS (
    SELECT dataset,
           replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path,
           CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                ELSE 'number' END AS kind
    FROM (FROM ${documents} WHERE requested_date = '2025-01-02'), json_tree(document) AS node
    WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT dataset, field_path, if(count(DISTINCT kind) = 1, min(kind), 'string') AS value_type,
       count(*) AS value_count
FROM leaves GROUP BY dataset, field_path
