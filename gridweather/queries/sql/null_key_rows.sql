SELECT table_name, row_id,
       if(table_name = 'bronze_balance', 'technology_id', 'indicativo') AS column_name,
       'missing' AS reason, source_file
FROM ${bronze_keys} WHERE key_id IS NULL
UNION
SELECT table_name, row_id, if(table_name = 'bronze_balance', 'datetime', 'fecha'),
       if(key_time IS NULL, 'missing', 'unreadable_date'), source_file
FROM ${bronze_keys} WHERE own_date IS NULL
