WITH expected AS (
    SELECT source, dataset, DATE '2024-12-27' + unnest(range(12))::INT AS raw_date FROM feeds
), counted AS (
    SELECT source, dataset, requested_date AS raw_date, if(dataset = 'balance-electrico',
        len(document -> '$.included[*].attributes.content[*].attributes.values[*]'),
        len(document -> '$.data[*]')) AS record_count
    FROM ${documents}
)
SELECT source, dataset, raw_date, record_count IS NOT NULL AS found, record_count
FROM expected LEFT JOIN counted USING (source, dataset, raw_date)
