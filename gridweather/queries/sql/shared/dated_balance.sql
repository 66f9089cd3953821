-- The balance rows in "balance" with their own date.
SELECT *, try_cast(regexp_extract(datetime, '^\d{4}-\d{2}-\d{2}') AS DATE) AS own_date FROM balance
