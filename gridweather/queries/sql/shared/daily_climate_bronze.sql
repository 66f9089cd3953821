-- Climate bronze after the daily run of 2025-01-10, with the last day of each row's window.
SELECT r.*, DATE '2025-01-10' - lag_days AS window_end,
       TIMESTAMPTZ '2025-01-10 07:00:00+00' AS loaded_at
FROM ${climate_records} r JOIN feeds f ON f.source = r.source AND f.dataset = 'climatologia-diaria'
WHERE lag_days >= 0
  AND requested_date BETWEEN greatest(window_end - 13, DATE '2024-12-11') AND window_end
QUALIFY row_number() OVER (
    PARTITION BY fecha, indicativo ORDER BY source_file DESC, row_id DESC) = 1
