-- The climate rows in "climate" with their own date.
SELECT *, try_cast(regexp_extract(fecha, '^\d{4}-\d{2}-\d{2}') AS DATE) AS own_date FROM climate
