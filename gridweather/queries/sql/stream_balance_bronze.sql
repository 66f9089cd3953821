SELECT source_file, technology_id, datetime, group_id, technology_title, is_composite, value,
       percentage, payload_id, min(downloaded_at) OVER same_key AS loaded_at
FROM ${balance_entries}
WINDOW same_key AS (PARTITION BY source_file, technology_id, datetime)
QUALIFY row_number() OVER (same_key ORDER BY downloaded_at DESC, payload_id DESC, row_id DESC) = 1
