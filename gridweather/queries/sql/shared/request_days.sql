-- Each day of each acceptable backfill request, and what happens to it.
WITH days AS (
    SELECT request_id, source, dataset, coalesce(replace_existing, false) AS replace_existing,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS raw_date
    FROM backfill_requests JOIN feeds USING (source, dataset)
    WHERE start_date <= end_date
)
SELECT request_id, raw_date, listed IS NOT NULL AS is_listed, payload_id IS NOT NULL AS is_usable,
       CASE WHEN is_listed AND NOT replace_existing THEN 'skipped'
            WHEN is_usable THEN 'downloaded' ELSE 'failed' END AS outcome
FROM days
LEFT JOIN (SELECT DISTINCT source, dataset, raw_date, 1 AS listed FROM ${raw_inventory})
    USING (source, dataset, raw_date)
LEFT JOIN (SELECT source, dataset, requested_date AS raw_date, payload_id FROM ${documents})
    USING (source, dataset, raw_date)
