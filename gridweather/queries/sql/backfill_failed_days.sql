WITH failed AS (
    SELECT DISTINCT source, dataset, raw_date
    FROM ${request_days} JOIN backfill_requests USING (request_id)
    WHERE outcome = 'failed'
), last_attempts AS (
    SELECT source, dataset, requested_date AS raw_date,
           last(status ORDER BY downloaded_at, payload_id) AS status
    FROM feed_payloads JOIN (SELECT payload_id, status FROM ${validate_payloads}) USING (payload_id)
    GROUP BY ALL
)
SELECT source, dataset, raw_date, coalesce(status, 'no_payload') AS reason
FROM failed LEFT JOIN last_attempts USING (source, dataset, raw_date)
