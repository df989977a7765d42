-- uses: yielded_days
SELECT store_id, metric_date, run_id, status, seo_clicks, seo_impressions
FROM yielded_days
WHERE feed = 'gsc' AND is_current
