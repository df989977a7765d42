-- uses: dated_traffic
SELECT store_id, run_id, record_type, metric_date, dimension_values[2] AS channel_group,
       numbers[1]::DOUBLE AS sessions, numbers[2]::DOUBLE AS engaged_sessions, numbers[3]::DOUBLE AS conversions,
       numbers[4]::DOUBLE AS ecommerce_purchases, numbers[5]::DOUBLE AS total_revenue
FROM dated_traffic
WHERE good AND record_type = 'channel'
UNION ALL BY NAME
SELECT store_id, run_id, record_type, metric_date, landing_page, dimension_values[3] AS event_name,
       numbers[1]::DOUBLE AS event_count
FROM dated_traffic
WHERE good AND record_type = 'funnel_event' AND dimension_values[3] IN ('add_to_cart', 'begin_checkout')
