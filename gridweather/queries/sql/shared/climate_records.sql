-- Every station record of the stored climate documents; row_id is its place in the document.
SELECT source, requested_date, record, row_id, source_file,
       record ->> 'fecha' AS fecha, record ->> 'indicativo' AS indicativo,
       record ->> 'nombre' AS nombre, record ->> 'provincia' AS provincia,
       record ->> 'altitud' AS altitud, record ->> 'tmed' AS tmed, record ->> 'tmin' AS tmin,
       record ->> 'tmax' AS tmax, record ->> 'prec' AS prec, record ->> 'velmedia' AS velmedia,
       record ->> 'racha' AS racha, record ->> 'dir' AS dir, record ->> 'hrMedia' AS hrmedia,
       record ->> 'hrMin' AS hrmin, record ->> 'hrMax' AS hrmax, record ->> 'sol' AS sol
FROM (
    SELECT source, requested_date, source_file, unnest(document -> '$.data[*]') AS record,
           generate_subscripts(document -> '$.data[*]', 1) AS row_id
    FROM ${documents} WHERE dataset = 'climatologia-diaria'
)
