WITH rebuilt AS ${build_generation_silver}
SELECT fecha, tecnologia_id,
       CASE WHEN r.source_file IS NULL THEN 'only_stored'
            WHEN s.source_file IS NULL THEN 'only_rebuilt' ELSE 'changed' END AS kind,
       s.generacion_mwh AS stored_mwh, r.generacion_mwh AS rebuilt_mwh,
       r.generacion_mwh - s.generacion_mwh AS delta_mwh
FROM silver_generation s FULL JOIN rebuilt r USING (fecha, tecnologia_id)
WHERE fecha IN (SELECT fecha FROM silver_generation INTERSECT SELECT fecha FROM rebuilt)
  AND (kind <> 'changed' OR stored_mwh IS DISTINCT FROM rebuilt_mwh)
