WITH energy AS (FROM silver_generation LEFT JOIN silver_technologies USING (tecnologia_id))
FROM ${energy_days}
