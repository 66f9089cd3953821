WITH days AS (
    SELECT source, dataset, requested_date, count(*) AS attempts,
           count(*) FILTER (status <> 'ok') AS failures,
           min(timezone('UTC', downloaded_at)::DATE - requested_date) FILTER (status = 'ok') AS wait
    FROM feed_payloads JOIN (SELECT payload_id, status FROM ${validate_payloads}) USING (payload_id)
    GROUP BY ALL
)
SELECT source, dataset, lag_days, count(requested_date) AS requested_days,
       coalesce(sum(attempts), 0)::BIGINT AS attempts,
       coalesce(sum(failures), 0)::BIGINT AS failed_attempts,
       count(wait) AS usable_days, count(*) FILTER (wait > lag_days) AS late_days,
       max(wait)::INT AS longest_wait_days
FROM feeds LEFT JOIN days USING (source, dataset)
GROUP BY source, dataset, lag_days
