SELECT table_name, if(table_name = 'bronze_balance', source_file, NULL) AS key_file, key_id,
       key_time, count(*) AS filas, count(DISTINCT row_id) AS deliveries,
       count(DISTINCT source_file) AS file_count
FROM ${bronze_keys} GROUP BY ALL HAVING filas > 1
