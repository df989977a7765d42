-- Search rows with their date, their fetch's state, and whether they are current.
-- uses: report_dates
SELECT s.*, d.metric_date, s.row_keys[2] AS page_url, s.row_keys[3] AS query_text,
       f.feed IS NOT NULL AS listed, listed AND f.error_text IS NULL AS good,
       left(s.run_id, 10)::DATE - d.metric_date BETWEEN 1 AND 4 AS in_range,
       s.run_id = max(s.run_id) FILTER (good AND in_range)
                  OVER (PARTITION BY s.store_id, s.record_type, d.metric_date) AS is_current,
       coalesce(s.click_count, 0) AS clicks, coalesce(s.impressions, 0) AS shown
FROM search_rows s
LEFT JOIN report_dates d ON d.date_text = s.row_keys[1]
LEFT JOIN feed_runs f ON f.store_id = s.store_id AND f.run_id = s.run_id AND f.feed = 'gsc'
