-- uses: yielded_days
SELECT store_id, metric_date, run_id, status, sessions, engaged_sessions, conversions, ecommerce_purchases,
       ga4_revenue, add_to_cart, begin_checkout
FROM yielded_days
WHERE feed = 'ga4' AND is_current
