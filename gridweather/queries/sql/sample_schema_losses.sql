WITH fields AS (
    SELECT requested_date, record, unnest(json_keys(record)) AS field_name FROM ${climate_records}
), filled AS (
    SELECT *, if((record ->> field_name) IS NULL, NULL, requested_date) AS filled_on FROM fields
)
SELECT field_name, bool_or(requested_date = '2024-12-30') AS in_sample,
       count(filled_on) AS value_count, min(filled_on) AS first_day, max(filled_on) AS last_day,
       if(in_sample, 0, value_count) AS lost_values
FROM filled GROUP BY field_name
