SELECT path, source, dataset, raw_date, size_bytes,
       raw_date = max(raw_date) OVER (PARTITION BY source, dataset) AS is_latest
FROM ${day_folder_files} WHERE file_name = 'data.json'
