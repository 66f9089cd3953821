SELECT tecnologia_id, * EXCLUDE (tecnologia_id)
FROM silver_generation LEFT JOIN silver_technologies USING (tecnologia_id)
