WITH balance AS (
    SELECT *, TIMESTAMPTZ '2025-01-10 07:00:00+00' AS loaded_at FROM ${balance_entries}
    WHERE payload_id IN (SELECT payload_id FROM ${documents})
)
SELECT f.*, d.* EXCLUDE (tecnologia_id)
FROM ${generation_fact} f
LEFT JOIN ${technologies} d ON f.tecnologia_id IS NOT DISTINCT FROM d.tecnologia_id
