-- Balance bronze after the daily run of 2025-01-10, with the last day of each row's window.
SELECT e.*, DATE '2025-01-10' - lag_days AS window_end,
       TIMESTAMPTZ '2025-01-10 07:00:00+00' AS loaded_at
FROM ${balance_entries} e JOIN feeds f ON f.source = e.source AND f.dataset = 'balance-electrico'
WHERE payload_id IN (SELECT payload_id FROM ${documents}) AND lag_days >= 0
  AND requested_date BETWEEN greatest(window_end - 13, DATE '2024-12-11') AND window_end
QUALIFY row_number() OVER (
    PARTITION BY source_file, technology_id, datetime ORDER BY row_id DESC) = 1
