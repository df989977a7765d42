-- uses: store_settings_validation
WITH required(feed, names) AS (
    VALUES ('behavior', ['behavior_project_id', 'behavior_export_token']),
           ('ga4', ['service_account_file', 'ga4_property_id']),
           ('gsc', ['service_account_file', 'gsc_site_url']),
           ('google_ads', ['ads_customer_id', 'ads_developer_token', 'ads_client_id', 'ads_client_secret',
                           'ads_refresh_token']),
           ('shopify', ['shop_domain', 'shop_access_token'])
), last_lines AS (
    SELECT * FROM access_settings QUALIFY line_no = max(line_no) OVER (PARTITION BY store_id, setting_name)
), traces AS (
    SELECT store_id, run_id, feed FROM feed_runs UNION SELECT store_id, run_id, 'behavior' FROM behavior_responses
), feeds AS (
    SELECT s.store_id, r.feed, is_valid,
           list_filter(names, lambda name: NOT list_contains(coalesce(in_force, []), name)) AS missing_settings,
           (SELECT count(DISTINCT run_id) FROM traces t WHERE t.store_id = s.store_id) AS runs,
           (SELECT count(*) FROM traces t WHERE t.store_id = s.store_id AND t.feed = r.feed) AS attempted_runs
    FROM store_settings_validation s
    LEFT JOIN (SELECT store_id, list(setting_name) AS in_force FROM last_lines WHERE value_length > 0 GROUP BY ALL)
        USING (store_id)
    CROSS JOIN required r
)
SELECT * EXCLUDE (is_valid),
       CASE WHEN len(missing_settings) > 0 THEN if(attempted_runs = 0, 'never_set_up', 'credentials_missing')
            WHEN runs = 0 THEN 'not_run' WHEN attempted_runs < runs THEN 'left_out' ELSE 'ok' END AS verdict,
       is_valid AND max(len(missing_settings)) OVER (PARTITION BY store_id) = 0 AS store_ready
FROM feeds
