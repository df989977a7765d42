-- Stored facts with their snapshot date, and their counts under the summary names with 0 for null.
SELECT *, left(snapshot_id, 10)::DATE AS snapshot_date,
       coalesce(total_sessions, 0) AS sessions, coalesce(dead_click_count, 0) AS dead_clicks,
       coalesce(rage_click_count, 0) AS rage_clicks, coalesce(error_click_count, 0) AS error_clicks,
       coalesce(script_error_count, 0) AS script_errors, coalesce(quickback_click_count, 0) AS quickbacks,
       coalesce(excessive_scroll_count, 0) AS excessive_scrolls,
       20 * error_clicks + 20 * script_errors + 15 * dead_clicks + 10 * rage_clicks + 12 * quickbacks AS tenths
FROM stored_facts
