-- The listed files that lie directly in the folder of a real day.
SELECT path, size_bytes, sidecar, p.source, p.dataset, p.file_name,
       try_cast(p.y || '-' || p.m || '-' || p.d AS DATE) AS raw_date
FROM (
    SELECT *, regexp_extract(path,
        '^([^/]+)/([^/]+)/year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/([^/]+)$',
        ['source', 'dataset', 'y', 'm', 'd', 'file_name']) AS p
    FROM raw_listing
)
WHERE raw_date IS NOT NULL
