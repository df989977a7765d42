SELECT store_id, metric_date, run_id,
       coalesce(m['sessions'], 0) AS sessions, coalesce(m['engaged_sessions'], 0) AS engaged_sessions,
       coalesce(m['conversions'], 0) AS conversions, coalesce(m['ecommerce_purchases'], 0) AS ecommerce_purchases,
       coalesce(m['ga4_revenue'], 0) AS ga4_revenue, coalesce(m['add_to_cart'], 0) AS add_to_cart,
       coalesce(m['begin_checkout'], 0) AS begin_checkout
FROM (SELECT *, metrics_json::JSON::MAP(VARCHAR, DOUBLE) AS m FROM stored_metrics)
WHERE feed = 'ga4' AND status IN ('complete', 'valid_zero')
  AND metric_date BETWEEN DATE '2026-09-15' AND DATE '2026-10-14'
