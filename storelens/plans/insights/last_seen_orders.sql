-- Each order once, as its newest record shows it.
-- uses: order_records
SELECT * FROM order_records
WHERE order_id <> ''
QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY run_id DESC, page_no DESC, edge_index DESC) = 1
