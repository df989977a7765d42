-- uses: daily_metrics_upsert, merged_windows
WITH weeks AS (
    SELECT store_id, unnest(['current', 'previous']) AS period, current_end - unnest([0, 7]) AS period_end
    FROM merged_windows
), sums AS (
    SELECT store_id, period, period_end - 6 AS period_start, period_end,
           coalesce(sum(COLUMNS('^revenue$')) FILTER (feed = 'shopify'), 0),
           coalesce(sum(COLUMNS('^orders$')) FILTER (feed = 'shopify'), 0),
           coalesce(sum(COLUMNS('^(sessions|add_to_cart|begin_checkout)$')) FILTER (feed = 'ga4'), 0),
           coalesce(sum(COLUMNS('^ad_spend$')) FILTER (feed = 'google_ads'), 0),
           coalesce(sum(COLUMNS('^ad_c.*')) FILTER (feed = 'google_ads'), 0),
           coalesce(sum(COLUMNS('^seo_.*')) FILTER (feed = 'gsc'), 0)
    FROM weeks JOIN daily_metrics_upsert USING (store_id)
    WHERE period_end - metric_date BETWEEN 0 AND 6 AND status IN ('complete', 'valid_zero')
    GROUP BY store_id, period, period_end
)
SELECT *, add_to_cart / nullif(sessions, 0) AS add_to_cart_rate,
       begin_checkout / nullif(sessions, 0) AS checkout_rate,
       begin_checkout / nullif(add_to_cart, 0) AS cart_to_checkout_rate,
       orders / nullif(sessions, 0) AS conversion_rate, revenue / nullif(orders, 0) AS aov,
       ad_conversion_value / nullif(ad_spend, 0) AS roas, ad_spend / nullif(ad_conversions, 0) AS cpa,
       seo_clicks / nullif(seo_impressions, 0) AS seo_ctr
FROM sums
