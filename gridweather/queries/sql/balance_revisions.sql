WITH pairs AS (
    SELECT payload_id, source, requested_date, lag(payload_id) OVER (
        PARTITION BY source, requested_date ORDER BY downloaded_at, payload_id) AS previous_payload_id
    FROM feed_payloads
    WHERE payload_id IN (SELECT payload_id FROM ${validate_payloads}
                         WHERE status = 'ok' AND dataset = 'balance-electrico')
    QUALIFY previous_payload_id IS NOT NULL
), measurements AS (
    SELECT payload_id AS id, technology_id, datetime, value FROM ${balance_entries}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY payload_id, technology_id, datetime)
), older AS (
    FROM pairs JOIN measurements ON id = previous_payload_id
), newer AS (
    FROM pairs JOIN measurements ON id = payload_id
), changes AS (
    SELECT coalesce(n.payload_id, o.payload_id) AS payload_id,
           coalesce(n.technology_id, o.technology_id) AS technology_id,
           coalesce(n.datetime, o.datetime) AS datetime,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
                WHEN o.value IS DISTINCT FROM n.value THEN 'changed' END AS kind,
           o.value AS old_value, n.value AS new_value
    FROM older o FULL JOIN newer n ON o.payload_id = n.payload_id
        AND o.technology_id IS NOT DISTINCT FROM n.technology_id
        AND o.datetime IS NOT DISTINCT FROM n.datetime
)
SELECT payload_id, previous_payload_id, source, requested_date, changes.* EXCLUDE (payload_id)
FROM changes JOIN pairs USING (payload_id) WHERE kind IS NOT NULL
