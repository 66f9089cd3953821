SELECT v.source, v.dataset, count(*) AS payloads, count(*) FILTER (status <> 'ok') AS rejected,
       count(source_file) AS days_stored, coalesce(sum(content_length), 0)::BIGINT AS stored_bytes,
       max(d.requested_date) AS latest_day
FROM ${validate_payloads} v LEFT JOIN ${land_raw_documents} d USING (payload_id)
GROUP BY v.source, v.dataset
