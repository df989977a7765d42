-- uses: dated_ads
SELECT *, ad_conversion_value / nullif(ad_spend, 0) AS roas, ad_spend / nullif(ad_conversions, 0) AS cpa
FROM (
    SELECT store_id,
           CASE grouping(campaign_id, ad_group_id) WHEN 0 THEN 'ad_group' WHEN 1 THEN 'campaign' ELSE 'store' END
               AS grain,
           campaign_id, ad_group_id, if(grouping(campaign_id) = 0, max(newest_name), NULL) AS campaign_name,
           sum(impressions)::BIGINT AS impressions, sum(ad_clicks)::BIGINT AS ad_clicks, sum(cost) AS ad_spend,
           sum(conversions) AS ad_conversions, sum(conversion_value) AS ad_conversion_value
    FROM (
        SELECT *, first_value(campaign_name) OVER (
                      PARTITION BY store_id, campaign_id
                      ORDER BY campaign_name IS NULL, run_id DESC, metric_date DESC, campaign_name DESC) AS newest_name
        FROM dated_ads
        WHERE is_current
    )
    GROUP BY store_id, ROLLUP (campaign_id, ad_group_id)
)
