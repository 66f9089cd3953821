SELECT request_id, source, dataset,
       CASE WHEN count(outcome) = 0 THEN 'rejected'
            WHEN bool_or(outcome = 'failed') THEN 'failed' ELSE 'ok' END AS status,
       count(*) FILTER (outcome = 'downloaded') AS downloaded,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'failed') AS failed
FROM backfill_requests LEFT JOIN ${request_days} USING (request_id)
GROUP BY request_id, source, dataset
