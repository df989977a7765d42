-- The elements of kept responses with their snapshot, canonical URL, and the measure they give a value to.
-- uses: snapshot_manifest, response_elements, element_fields, page_addresses
SELECT e.*, s.snapshot_id, NOT (s.truncation_risk OR s.schema_mismatch) AS clean, a.canonical_url,
       m.measure, f.number, e.block_index::BIGINT * 1000000 + e.row_index AS place
FROM response_elements e
JOIN snapshot_manifest s USING (response_id)
JOIN page_addresses a ON a.address IS NOT DISTINCT FROM e.raw_url
LEFT JOIN (VALUES
    ('Traffic', 'totalSessionCount', 'total_sessions'),
    ('DeadClickCount', 'subTotal', 'dead_click_count'),
    ('RageClickCount', 'subTotal', 'rage_click_count'),
    ('ErrorClickCount', 'subTotal', 'error_click_count'),
    ('ScriptErrorCount', 'subTotal', 'script_error_count'),
    ('QuickbackClick', 'subTotal', 'quickback_click_count'),
    ('ExcessiveScroll', 'subTotal', 'excessive_scroll_count'),
    ('ScrollDepth', 'averageScrollDepth', 'average_scroll_depth'),
    ('EngagementTime', 'activeTime', 'active_time_seconds')
) AS m(metric_name, key, measure) USING (metric_name)
LEFT JOIN element_fields f USING (response_id, block_index, row_index, key)
