-- uses: dated_traffic
SELECT *, engaged_sessions / nullif(sessions, 0) AS engagement_rate,
       ecommerce_purchases / nullif(sessions, 0) AS purchase_rate,
       sessions / nullif(sum(sessions) OVER (PARTITION BY store_id), 0) AS session_share
FROM (
    SELECT store_id, coalesce(dimension_values[2], '') AS channel_group, sum(numbers[1])::DOUBLE AS sessions,
           sum(numbers[2])::DOUBLE AS engaged_sessions, sum(numbers[3])::DOUBLE AS conversions,
           sum(numbers[4])::DOUBLE AS ecommerce_purchases, sum(numbers[5])::DOUBLE AS ga4_revenue
    FROM dated_traffic
    WHERE record_type = 'channel' AND is_current
    GROUP BY ALL
)
