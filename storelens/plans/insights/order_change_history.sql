-- uses: order_records
WITH sightings AS (
    SELECT *, to_json([financial_status, fulfillment_status, total_price::VARCHAR])::VARCHAR AS state
    FROM order_records
    WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY store_id, order_id, run_id ORDER BY page_no DESC, edge_index DESC) = 1
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY store_id, order_id ORDER BY run_id) AS differs
    FROM sightings
), numbered AS (
    SELECT *, (sum(differs::INT) OVER (PARTITION BY store_id, order_id ORDER BY run_id))::INT AS version_no
    FROM marked
), versions AS (
    SELECT store_id, order_id, version_no, financial_status, fulfillment_status, total_price,
           min(run_id) AS valid_from, count(*) AS runs
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (runs), lead(valid_from) OVER (PARTITION BY store_id, order_id ORDER BY version_no) AS valid_to,
       runs AS sightings, valid_to IS NULL AS is_current
FROM versions
