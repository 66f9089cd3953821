SELECT source_file, count(*) AS filas, count(DISTINCT technology_id) AS technologies
FROM bronze_balance GROUP BY source_file HAVING filas <> 21
