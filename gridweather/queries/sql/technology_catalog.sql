SELECT DISTINCT group_title, technology_id, technology_title, is_composite FROM bronze_balance
