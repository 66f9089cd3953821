SELECT zone_id, pair_name AS curve, floor(round(weather, 6))::INT AS bin_start, count(*) AS dias,
       avg(mwh) AS mean_mwh, quantile_cont(mwh, 0.1) AS p10_mwh,
       quantile_cont(mwh, 0.5) AS median_mwh, quantile_cont(mwh, 0.9) AS p90_mwh
FROM ${zone_pairs} WHERE weather IS NOT NULL AND mwh IS NOT NULL
GROUP BY ALL
