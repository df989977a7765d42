-- uses: page_orders, page_soundness
SELECT store_id, order_id, run_id, min(run_id) OVER (PARTITION BY store_id, order_id) AS first_run_id,
       created_at, financial_status, fulfillment_status, total_price
FROM page_orders JOIN page_soundness USING (store_id, run_id, page_no)
WHERE sound AND order_id <> ''
QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY run_id DESC, page_no DESC, edge_index DESC) = 1
