-- Every measurement of every usable balance response; row_id is its place in the response.
WITH responses AS (
    SELECT * FROM feed_payloads
    WHERE payload_id IN (SELECT payload_id FROM ${validate_payloads}
                         WHERE status = 'ok' AND dataset = 'balance-electrico')
), bodies AS MATERIALIZED (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS body FROM responses
), energy_groups AS (
    SELECT * EXCLUDE (body), body -> 'data' AS head, unnest(body -> '$.included[*]') AS g,
           generate_subscripts(body -> '$.included[*]', 1) AS i
    FROM bodies
), series AS (
    SELECT * EXCLUDE (g), g ->> 'id' AS group_id, g ->> 'type' AS group_type,
           g ->> '$.attributes.title' AS group_title, unnest(g -> '$.attributes.content[*]') AS s,
           generate_subscripts(g -> '$.attributes.content[*]', 1) AS j
    FROM energy_groups
), entries AS (
    SELECT *, unnest(s -> '$.attributes.values[*]') AS v,
           generate_subscripts(s -> '$.attributes.values[*]', 1) AS k
    FROM series
)
SELECT payload_id, source, requested_date, downloaded_at,
       row_number() OVER (PARTITION BY payload_id ORDER BY i, j, k) AS row_id,
       source || '/' || dataset || strftime(requested_date, '/year=%Y/month=%m/day=%d/data.json')
           AS source_file,
       head ->> 'type' AS dataset_type,
       head ->> 'id' AS dataset_id,
       head ->> '$.attributes.title' AS dataset_title,
       head ->> '$.attributes."last-update"' AS dataset_last_update,
       group_id, group_type, group_title,
       s ->> 'id' AS technology_id,
       s ->> 'type' AS technology_type,
       s ->> 'groupId' AS technology_group_id,
       s ->> '$.attributes.title' AS technology_title,
       (s ->> '$.attributes.composite')::BOOLEAN AS is_composite,
       (s ->> '$.attributes.total')::DOUBLE AS total,
       (s ->> '$.attributes."total-percentage"')::DOUBLE AS total_percentage,
       v ->> 'datetime' AS datetime,
       (v ->> 'value')::DOUBLE AS value,
       (v ->> 'percentage')::DOUBLE AS percentage
FROM entries
