-- uses: page_orders, judged_fetches
SELECT store_id, run_id, page_no, edge_index, created_at, timezone(zone, created_at)::DATE AS order_date,
       order_id, order_name, currency, subtotal_price, total_price, total_tax,
       financial_status, fulfillment_status, source_name, landing_site, referring_site
FROM page_orders JOIN judged_fetches USING (store_id, run_id)
WHERE feed = 'shopify' AND good
