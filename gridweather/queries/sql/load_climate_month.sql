SELECT * EXCLUDE (source, requested_date, record, row_id),
       TIMESTAMPTZ '2025-01-10 07:00:00+00' AS loaded_at
FROM ${climate_records}
WHERE requested_date BETWEEN '2024-12-01' AND '2024-12-31'
