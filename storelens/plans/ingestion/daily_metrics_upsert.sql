-- uses: yielded_days
SELECT store_id, feed, metric_date, run_id, status,
       unnest(json_transform(metrics_json, '{
           "orders": "DOUBLE", "revenue": "DOUBLE", "sessions": "DOUBLE", "engaged_sessions": "DOUBLE",
           "conversions": "DOUBLE", "ecommerce_purchases": "DOUBLE", "ga4_revenue": "DOUBLE",
           "add_to_cart": "DOUBLE", "begin_checkout": "DOUBLE", "ad_clicks": "DOUBLE", "ad_spend": "DOUBLE",
           "ad_conversions": "DOUBLE", "ad_conversion_value": "DOUBLE", "seo_clicks": "DOUBLE",
           "seo_impressions": "DOUBLE"}'))
FROM stored_metrics ANTI JOIN yielded_days USING (store_id, feed, metric_date)
UNION ALL BY NAME
SELECT * EXCLUDE (is_current) FROM yielded_days WHERE is_current
