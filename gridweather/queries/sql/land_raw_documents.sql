SELECT source, dataset, requested_date, source_file, payload_id,
       strftime(make_timestamp(epoch_us(downloaded_at)), '%Y-%m-%dT%H:%M:%SZ') AS downloaded_at,
       strlen(document) AS content_length
FROM ${documents}
