WITH folders AS (
    SELECT regexp_replace(path, '/[^/]*$', '') AS folder, source, dataset, raw_date,
           max(size_bytes) FILTER (file_name = 'data.json') AS size,
           bool_or(file_name = 'metadata.json') AS has_sidecar,
           try_cast(max(sidecar) FILTER (file_name = 'metadata.json') AS JSON) AS claim
    FROM ${day_folder_files} WHERE file_name IN ('data.json', 'metadata.json')
    GROUP BY 1, 2, 3, 4
), judged AS (
    SELECT *, coalesce(json_type(claim) = 'OBJECT', false) AS readable FROM folders
), problems AS (
    SELECT folder, unnest([
        if(NOT has_sidecar, 'missing_sidecar', NULL),
        if(size IS NULL, 'missing_data', NULL),
        if(size = 0, 'empty_data', NULL),
        if(has_sidecar AND NOT readable, 'unreadable_sidecar', NULL),
        if(readable AND ((claim ->> 'source') IS DISTINCT FROM source
                         OR (claim ->> 'dataset') IS DISTINCT FROM dataset
                         OR (claim ->> 'requested_date') IS DISTINCT FROM raw_date::VARCHAR),
           'wrong_key', NULL),
        if(readable AND size IS NOT NULL
           AND try_cast(claim ->> 'content_length' AS DOUBLE) IS DISTINCT FROM size,
           'wrong_length', NULL)
    ]) AS problem, source, dataset, raw_date
    FROM judged
)
FROM problems WHERE problem IS NOT NULL
