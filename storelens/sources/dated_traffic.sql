-- Traffic rows with their date, their fetch's state, their five metrics, and whether they are current.
-- uses: report_dates
SELECT t.*, d.metric_date,
       f.feed IS NOT NULL AS listed, listed AND f.error_text IS NULL AS good,
       left(t.run_id, 10)::DATE - d.metric_date BETWEEN 1 AND 4 AS in_range,
       t.run_id = max(t.run_id) FILTER (good AND in_range)
                  OVER (PARTITION BY t.store_id, t.record_type, d.metric_date) AS is_current,
       list_transform([1, 2, 3, 4, 5],
                      lambda i: coalesce(try_cast(t.metric_values[i] AS DECIMAL(18, 6)), 0)) AS numbers,
       split_part(coalesce(t.dimension_values[2], ''), '?', 1) AS landing_page
FROM traffic_rows t
LEFT JOIN report_dates d ON d.date_text = t.dimension_values[1]
LEFT JOIN feed_runs f ON f.store_id = t.store_id AND f.run_id = t.run_id AND f.feed = 'ga4'
