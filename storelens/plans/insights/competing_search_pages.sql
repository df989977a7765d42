-- uses: current_search_details
WITH pairs AS (
    SELECT store_id, query_text, canonical_url, sum(clicks) AS clicks, sum(shown) AS shown
    FROM current_search_details
    WHERE page_url <> '' AND query_text <> ''
    GROUP BY ALL
)
SELECT store_id, query_text, count(*) AS pages, sum(clicks) AS seo_clicks, sum(shown) AS seo_impressions,
       list(canonical_url ORDER BY shown DESC, canonical_url)[1] AS top_page,
       list(canonical_url ORDER BY shown DESC, canonical_url)[2] AS second_page,
       max(shown) / nullif(sum(shown), 0) AS top_share
FROM pairs
GROUP BY ALL
HAVING count(*) >= 2
