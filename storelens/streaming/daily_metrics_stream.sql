-- uses: yielded_days
SELECT store_id, feed, metric_date, measure, run_id, measure_value
FROM yielded_days
UNPIVOT (measure_value FOR measure IN (
    orders, revenue, sessions, engaged_sessions, conversions, ecommerce_purchases, ga4_revenue, add_to_cart,
    begin_checkout, ad_clicks, ad_spend, ad_conversions, ad_conversion_value, seo_clicks, seo_impressions))
WHERE is_current
