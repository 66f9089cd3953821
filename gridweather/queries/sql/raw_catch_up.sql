WITH counted AS (
    SELECT r.*, count(payload_id) AS downloaded, max(requested_date) AS last_download
    FROM ${pending_ranges} r
    LEFT JOIN ${documents} d ON d.source = r.source AND d.dataset = r.dataset
                            AND requested_date BETWEEN start_date AND end_date
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(end_date - start_date + 1, 0) - downloaded AS failed FROM counted
)
SELECT source, dataset,
       CASE WHEN status <> 'pending' THEN status WHEN failed > 0 THEN 'failed' ELSE 'ok' END
           AS status,
       latest_day AS latest_before, start_date, end_date, downloaded, failed,
       coalesce(last_download, latest_day) AS latest_after
FROM judged
