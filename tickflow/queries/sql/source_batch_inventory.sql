-- Distinct feed batches: first two path segments joined by '_', the feed, the folder as a date.
SELECT DISTINCT split_part(file_path, '/', 1) || '_' || split_part(file_path, '/', 2) AS batch,
    split_part(file_path, '/', 1) AS feed,
    CAST(try_strptime(split_part(file_path, '/', 2), '%Y-%m-%d') AS DATE) AS folder_date
FROM feed_lines
