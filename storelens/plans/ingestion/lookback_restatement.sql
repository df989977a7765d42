-- uses: yielded_days
SELECT store_id, feed, metric_date, run_id, (row_number() OVER versions)::INT AS version_no,
       (left(run_id, 10)::DATE - metric_date)::INT AS age_days,
       round(coalesce(revenue, sessions, ad_conversions, seo_clicks), 6) AS lead_value,
       lag(lead_value) OVER versions AS prior_value,
       (prior_value <> lead_value) IS TRUE AS changed, is_current
FROM yielded_days
WINDOW versions AS (PARTITION BY store_id, feed, metric_date ORDER BY run_id)
