-- uses: yielded_days
SELECT store_id, metric_date, run_id, status, orders::BIGINT AS orders, revenue
FROM yielded_days
WHERE feed = 'shopify' AND is_current
