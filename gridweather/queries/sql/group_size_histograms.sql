SELECT breakdown, filas AS group_size, count(*) AS group_count
FROM ${group_counts} WHERE breakdown NOT IN ('composite_flag', 'energy_group')
GROUP BY ALL
