SELECT source_file, group_id, datetime,
       count(*) FILTER (is_composite) AS subtotal_rows,
       count(*) FILTER (NOT is_composite) AS leaf_rows,
       sum(value) FILTER (is_composite) AS subtotal_mwh,
       coalesce(sum(value) FILTER (NOT is_composite), 0) AS leaf_mwh,
       subtotal_mwh - leaf_mwh AS difference_mwh
FROM (SELECT DISTINCT * FROM bronze_balance)
WHERE COLUMNS(['group_id', 'datetime', 'is_composite', 'value']) IS NOT NULL
GROUP BY source_file, group_id, datetime
HAVING abs(difference_mwh) > 0.001
