-- The rows in "climate" with their seven decimal and four whole numbers typed, as lists.
SELECT *,
       list_transform([tmed, tmin, tmax, prec, velmedia, racha, sol], lambda text: CASE
           WHEN text = 'Ip' THEN 0
           WHEN regexp_full_match(text, ' *[-+0-9.,eE]+ *')
                AND isfinite(try_cast(replace(text, ',', '.') AS DOUBLE))
           THEN try_cast(replace(text, ',', '.') AS DOUBLE) END) AS decimals,
       list_transform([altitud, hrmedia, hrmin, hrmax], lambda text: CASE
           WHEN regexp_full_match(text, ' *[-+]?[0-9]+ *') THEN try_cast(text AS INT) END) AS wholes
FROM ${dated_climate}
