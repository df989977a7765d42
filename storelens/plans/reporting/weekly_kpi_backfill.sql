-- uses: window_ends, covered_days
WITH weeks AS (
    SELECT store_id, current_end, (current_end - metric_date) // 7 AS weeks_back,
           sum(revenue)::DOUBLE AS revenue, sum(orders)::DOUBLE AS orders, sum(sessions)::DOUBLE AS sessions,
           sum(ad_spend)::DOUBLE AS ad_spend, sum(orders) / nullif(sum(sessions), 0) AS conversion_rate,
           sum(ad_conversion_value) / nullif(sum(ad_spend), 0) AS roas
    FROM window_ends JOIN covered_days USING (store_id)
    WHERE current_end - metric_date BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT c.* EXCLUDE (weeks_back), p.revenue AS previous_revenue, p.orders AS previous_orders,
       p.sessions AS previous_sessions, p.ad_spend AS previous_ad_spend,
       p.conversion_rate AS previous_conversion_rate, p.roas AS previous_roas
FROM weeks c JOIN weeks p USING (store_id, current_end)
WHERE c.weeks_back = 0 AND p.weeks_back = 1
