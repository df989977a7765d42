-- uses: order_records, orders_feed_ingest
WITH counted AS (
    SELECT o.*, order_id <> ''
               AND row_number() OVER (PARTITION BY o.store_id, order_id ORDER BY o.run_id, page_no, edge_index) > 1
               AS repeats
    FROM order_records o
    JOIN orders_feed_ingest d ON d.store_id = o.store_id AND d.run_id = o.run_id AND d.metric_date = o.order_date
)
SELECT store_id, financial_status, c.currency,
       (c.currency <> '' AND c.currency = s.currency) IS TRUE AS is_store_currency,
       count(*) AS orders, sum(total_price) AS revenue, count(*) FILTER (repeats) AS repeated_orders,
       sum(if(repeats, total_price, 0)) AS repeated_revenue
FROM counted c LEFT JOIN stores s USING (store_id)
GROUP BY ALL
