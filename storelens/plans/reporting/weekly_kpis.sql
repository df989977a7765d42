-- uses: covered_days, aligned_window
WITH weeks AS (
    SELECT store_id, unnest(['current', 'previous']) AS period,
           unnest([current_start, previous_start]) AS period_start, unnest([current_end, previous_end]) AS period_end
    FROM aligned_window
), sums AS (
    SELECT store_id, period, period_start, period_end,
           sum(COLUMNS('^(revenue|orders|sessions|add_to_cart|begin_checkout|ad_.*|seo_.*)$'))::DOUBLE
    FROM weeks JOIN covered_days USING (store_id)
    WHERE metric_date BETWEEN period_start AND period_end
    GROUP BY ALL
)
SELECT *, add_to_cart / nullif(sessions, 0) AS add_to_cart_rate,
       begin_checkout / nullif(sessions, 0) AS checkout_rate,
       begin_checkout / nullif(add_to_cart, 0) AS cart_to_checkout_rate,
       orders / nullif(sessions, 0) AS conversion_rate, revenue / nullif(orders, 0) AS aov,
       ad_conversion_value / nullif(ad_spend, 0) AS roas, ad_spend / nullif(ad_conversions, 0) AS cpa,
       seo_clicks / nullif(seo_impressions, 0) AS seo_ctr
FROM sums
