-- Each order page once, with its body if that is an error-free JSON object sent with status 200.
SELECT store_id, run_id, page_no,
       CASE WHEN json_type(doc) = 'OBJECT' AND coalesce(doc ->> '$.errors', '') IN ('', '[]', '{}')
            THEN doc END AS doc
FROM (
    SELECT DISTINCT store_id, run_id, page_no,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
    FROM order_pages
)
