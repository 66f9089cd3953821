SELECT source, dataset,
       CASE WHEN payload_id IS NULL THEN 'failed'
            WHEN listed THEN 'replaced' ELSE 'created' END AS outcome,
       payload_id, source_file, content_length
FROM feeds
LEFT JOIN (FROM ${land_raw_documents} WHERE requested_date = '2025-01-01') USING (source, dataset)
LEFT JOIN (SELECT DISTINCT source, dataset, true AS listed FROM ${raw_inventory}
           WHERE raw_date = '2025-01-01') USING (source, dataset)
