SELECT file_path,
    regexp_extract(file_path, '(?:^|/)([A-Z0-9]+)-trades-[^/]*\.csv$', 1) AS symbol,
    modified_at, size_bytes
FROM bucket_files
WHERE symbol <> '' AND file_path NOT IN (SELECT file_path FROM processed_files)
