-- Flat ad rows with their date, their fetch's state, and whether they are current.
-- uses: report_dates
SELECT a.store_id, a.run_id, d.metric_date,
       a.campaign.id AS campaign_id, a.campaign.name AS campaign_name,
       a.ad_group.id AS ad_group_id, a.ad_group.name AS ad_group_name,
       coalesce(a.metrics.impressions, 0) AS impressions, coalesce(a.metrics.clicks, 0) AS ad_clicks,
       coalesce(a.metrics.cost_micros, 0) / 1e6 AS cost, coalesce(a.metrics.conversions, 0) AS conversions,
       coalesce(a.metrics.conversions_value, 0) AS conversion_value,
       f.feed IS NOT NULL AS listed, listed AND f.error_text IS NULL AS good,
       left(a.run_id, 10)::DATE - d.metric_date BETWEEN 1 AND 3 AS in_range,
       a.run_id = max(a.run_id) FILTER (good AND in_range)
                  OVER (PARTITION BY a.store_id, d.metric_date) AS is_current
FROM ad_rows a
LEFT JOIN report_dates d ON d.date_text = a.segments.date
LEFT JOIN feed_runs f ON f.store_id = a.store_id AND f.run_id = a.run_id AND f.feed = 'google_ads'
