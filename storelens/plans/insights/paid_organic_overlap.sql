-- uses: dated_ads, current_search_details
WITH paid AS (
    SELECT * FROM dated_ads SEMI JOIN current_search_details USING (store_id, metric_date) WHERE is_current
), organic AS (
    SELECT * FROM current_search_details SEMI JOIN paid USING (store_id, metric_date)
), ad_groups AS (
    SELECT store_id, ad_group_id,
           last(ad_group_name ORDER BY metric_date, ad_group_name) FILTER (ad_group_name IS NOT NULL) AS name,
           sum(cost) AS ad_spend, sum(ad_clicks)::BIGINT AS ad_clicks
    FROM paid
    WHERE ad_group_id IS NOT NULL
    GROUP BY store_id, ad_group_id
)
SELECT g.store_id, ad_group_id, name AS ad_group_name, ad_spend, ad_clicks,
       count(DISTINCT query_text) AS matched_queries,
       coalesce(sum(clicks), 0) AS seo_clicks, coalesce(sum(shown), 0) AS seo_impressions,
       sum(o.avg_position * shown) FILTER (shown > 0)
           / sum(shown) FILTER (shown > 0 AND o.avg_position IS NOT NULL) AS avg_position,
       ad_clicks / nullif(ad_clicks + seo_clicks, 0) AS paid_share
FROM ad_groups g
LEFT JOIN organic o ON o.store_id = g.store_id AND trim(name, ' ') <> '' AND list_has_all(
    string_split(lower(query_text), ' '), list_filter(string_split(lower(name), ' '), lambda word: word <> '')
)
GROUP BY g.store_id, ad_group_id, name, ad_spend, ad_clicks
