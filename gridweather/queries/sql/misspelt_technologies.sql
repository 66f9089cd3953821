SELECT tecnologia_id, tecnologia_nombre, expected_name,
       count(*) AS dias, sum(generacion_mwh) AS missed_mwh
FROM (
    SELECT *, CASE lower(strip_accents(trim(tecnologia_nombre)))
        WHEN 'eolica' THEN 'Eólica'
        WHEN 'solar fotovoltaica' THEN 'Solar fotovoltaica' END AS expected_name
    FROM silver_technologies
)
JOIN silver_generation USING (tecnologia_id)
WHERE tecnologia_nombre <> expected_name
GROUP BY ALL
