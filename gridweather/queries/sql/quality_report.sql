(WITH technologies AS (FROM silver_technologies), generation AS (FROM silver_generation),
      stations AS (FROM silver_stations), weather AS (FROM silver_weather)
 SELECT 'stored' AS data_state, *, failures = 0 AS passed FROM ${check_failures})
UNION ALL
(WITH technologies AS ${technology_dimension}, generation AS ${build_generation_silver},
      stations AS ${station_dimension}, weather AS ${build_climate_silver}
 SELECT 'rebuilt', *, failures = 0 FROM ${check_failures})
