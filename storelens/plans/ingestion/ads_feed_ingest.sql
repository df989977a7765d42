-- uses: yielded_days
SELECT store_id, metric_date, run_id, status, ad_clicks, ad_spend, ad_conversions, ad_conversion_value
FROM yielded_days
WHERE feed = 'google_ads' AND is_current
