-- Whether each order page is sound.
-- uses: page_documents, page_orders
SELECT store_id, run_id, page_no,
       bool_and(doc IS NOT NULL) AND count(edge_index) = count(created_at) AS sound
FROM page_documents LEFT JOIN page_orders USING (store_id, run_id, page_no)
GROUP BY ALL
