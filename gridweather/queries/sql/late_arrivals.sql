WITH delays AS (
    SELECT table_name, (make_timestamp(epoch_us(loaded_at))::DATE - own_date)::INT AS delay_days,
           count(DISTINCT row_id) AS filas
    FROM ${bronze_keys} GROUP BY ALL
)
SELECT *, sum(filas) OVER (PARTITION BY table_name ORDER BY delay_days)
              / sum(filas) OVER (PARTITION BY table_name) AS cumulative_share,
       delay_days > if(table_name = 'bronze_balance', 14, 16) AS beyond_lookback
FROM delays WHERE delay_days IS NOT NULL
UNION ALL SELECT *, NULL, NULL FROM delays WHERE delay_days IS NULL
