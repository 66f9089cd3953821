WITH balance AS (FROM bronze_balance) FROM ${generation_fact}
