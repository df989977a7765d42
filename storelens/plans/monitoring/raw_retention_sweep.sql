SELECT store_id, feed, folder_name,
       CASE WHEN feed = 'behavior' OR starts_with(folder_name, 'run_id=')
            THEN try_cast(regexp_extract(folder_name, '(run|snapshot)_id=(\d{4}-\d\d-\d\d)', 2) AS DATE)
       END AS folder_date,
       if(retention_days < 1, NULL, DATE '2026-11-04' - coalesce(retention_days, 400)) AS cutoff,
       (folder_date < cutoff) IS TRUE AS expired, size_bytes
FROM raw_folders LEFT JOIN stores USING (store_id)
