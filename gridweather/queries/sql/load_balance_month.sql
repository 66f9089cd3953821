SELECT * EXCLUDE (payload_id, source, requested_date, downloaded_at, row_id),
       TIMESTAMPTZ '2025-01-10 07:00:00+00' AS loaded_at
FROM ${balance_entries}
WHERE payload_id IN (SELECT payload_id FROM ${documents})
  AND requested_date BETWEEN '2024-12-01' AND '2024-12-31'
