-- uses: dated_search
SELECT store_id, run_id, record_type, coalesce(row_keys[1], '') AS date_text, metric_date,
       if(record_type = 'detail', coalesce(row_keys[2], ''), NULL) AS page_url,
       if(record_type = 'detail', coalesce(row_keys[3], ''), NULL) AS query_text,
       if(record_type = 'detail', coalesce(row_keys[4], ''), NULL) AS country,
       if(record_type = 'detail', coalesce(row_keys[5], ''), NULL) AS device,
       clicks AS click_count, shown AS impressions, coalesce(ctr, 0) AS ctr,
       coalesce(avg_position, 0) AS avg_position
FROM dated_search
WHERE good
