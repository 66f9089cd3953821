-- The balance rows that the daily run takes from bronze to silver.
WITH balance AS ${daily_balance_bronze}
SELECT * EXCLUDE (own_date) FROM ${dated_balance}
WHERE own_date BETWEEN window_end - 13 AND window_end
