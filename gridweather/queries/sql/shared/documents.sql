-- The newest usable response of each feed and day, as it is stored.
SELECT source, dataset, requested_date, payload_id, downloaded_at,
       source || '/' || dataset || strftime(requested_date, '/year=%Y/month=%m/day=%d/data.json')
           AS source_file,
       if(dataset = 'climatologia-diaria', '{"data": ' || body || '}', body) AS document
FROM feed_payloads
WHERE payload_id IN (SELECT payload_id FROM ${validate_payloads} WHERE status = 'ok')
QUALIFY row_number() OVER (
    PARTITION BY source, dataset, requested_date ORDER BY downloaded_at DESC, payload_id DESC) = 1
