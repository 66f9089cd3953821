SELECT payload_id, source, dataset, requested_date, CASE
    WHEN dataset NOT IN ('balance-electrico', 'climatologia-diaria') THEN 'unsupported_dataset'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
    WHEN dataset = 'balance-electrico'
         AND list_has_all(json_keys(body), ['data', 'included']) THEN 'ok'
    WHEN dataset = 'climatologia-diaria' AND json_type(body) = 'ARRAY' THEN 'ok'
    ELSE 'unexpected_structure' END AS status
FROM feed_payloads
