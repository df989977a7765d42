-- The daily rows of every good fetch, superseded or not, with a column per measure.
-- uses: judged_fetches, order_records, dated_traffic, dated_search, dated_ads
WITH asked AS (
    SELECT store_id, run_id, left(run_id, 10)::DATE - unnest([1, 2, 3, 4, 5, 6, 7]) AS order_date
    FROM judged_fetches
    WHERE good AND feed = 'shopify'
), days AS (
    SELECT store_id, 'shopify' AS feed, run_id, order_date AS metric_date, count(page_no)::DOUBLE AS orders,
           round_even(coalesce(sum(total_price::DECIMAL(18, 6)) * 100, 0)::DOUBLE, 0) / 100 AS revenue
    FROM asked LEFT JOIN order_records USING (store_id, run_id, order_date)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT store_id, 'ga4' AS feed, run_id, metric_date,
           (sum(numbers[1]) FILTER (is_channel))::DOUBLE AS sessions,
           (sum(numbers[2]) FILTER (is_channel))::DOUBLE AS engaged_sessions,
           (sum(numbers[3]) FILTER (is_channel))::DOUBLE AS conversions,
           (sum(numbers[4]) FILTER (is_channel))::DOUBLE AS ecommerce_purchases,
           (sum(numbers[5]) FILTER (is_channel))::DOUBLE AS ga4_revenue,
           sum(if(NOT is_channel AND event = 'add_to_cart', numbers[1], 0))::DOUBLE AS add_to_cart,
           sum(if(NOT is_channel AND event = 'begin_checkout', numbers[1], 0))::DOUBLE AS begin_checkout
    FROM (SELECT *, record_type = 'channel' AS is_channel, dimension_values[3] AS event FROM dated_traffic)
    WHERE good AND in_range
    GROUP BY ALL
    HAVING bool_or(is_channel)
    UNION ALL BY NAME
    SELECT store_id, 'google_ads' AS feed, run_id, metric_date, sum(ad_clicks)::DOUBLE AS ad_clicks,
           sum(cost) AS ad_spend, sum(conversions) AS ad_conversions, sum(conversion_value) AS ad_conversion_value
    FROM dated_ads
    WHERE good AND in_range
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT store_id, 'gsc' AS feed, run_id, metric_date, sum(clicks) AS seo_clicks, sum(shown) AS seo_impressions
    FROM dated_search
    WHERE good AND in_range AND record_type = 'daily_total'
    GROUP BY ALL
)
SELECT *,
       if(bool_or(greatest(abs(orders), abs(revenue), abs(sessions), abs(engaged_sessions), abs(conversions),
                           abs(ecommerce_purchases), abs(ga4_revenue), abs(add_to_cart), abs(begin_checkout),
                           abs(ad_clicks), abs(ad_spend), abs(ad_conversions), abs(ad_conversion_value),
                           abs(seo_clicks), abs(seo_impressions)) > 0) OVER (PARTITION BY store_id, feed, run_id),
          'complete', 'valid_zero') AS status,
       run_id = max(run_id) OVER (PARTITION BY store_id, feed, metric_date) AS is_current
FROM days
