-- The orders on every readable page.
-- uses: page_documents
WITH edges AS (
    SELECT store_id, run_id, page_no, unnest(edges) AS edge, generate_subscripts(edges, 1) - 1 AS edge_index
    FROM (SELECT *, json_extract(doc, '$.data.orders.edges[*]') AS edges FROM page_documents)
), fields AS (
    SELECT *, edge ->> '$.node.createdAt' AS created,
           list_transform(
               ['id', 'name', 'currentTotalPriceSet.shopMoney.currencyCode', 'displayFinancialStatus',
                'displayFulfillmentStatus', 'sourceName', 'landingPageUrl', 'referrerUrl'],
               lambda key: if(json_exists(edge, '$.node.' || key), edge ->> ('$.node.' || key), '')) AS texts,
           list_transform(
               ['currentSubtotalPriceSet', 'currentTotalPriceSet', 'currentTotalTaxSet'],
               lambda key: coalesce(
                   try_cast(edge ->> ('$.node.' || key || '.shopMoney.amount') AS DECIMAL(18, 6)), 0)) AS amounts
    FROM edges
)
SELECT store_id, run_id, page_no, edge_index::INT AS edge_index,
       CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(created AS TIMESTAMPTZ) END AS created_at,
       texts[1] AS order_id, texts[2] AS order_name, texts[3] AS currency,
       amounts[1]::DOUBLE AS subtotal_price, amounts[2]::DOUBLE AS total_price, amounts[3]::DOUBLE AS total_tax,
       texts[4] AS financial_status, texts[5] AS fulfillment_status, texts[6] AS source_name,
       texts[7] AS landing_site, texts[8] AS referring_site
FROM fields
