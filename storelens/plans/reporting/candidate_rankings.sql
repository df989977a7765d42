-- The experiment candidates without their sentences, whose wording is not fixed.
-- uses: top_friction_pages
SELECT store_id, page_rank, canonical_url, device, channel, sessions,
       CASE rate WHEN error_click_rate THEN 'Error Click' WHEN script_error_rate THEN 'Script Error'
                 WHEN dead_click_rate THEN 'Dead Click' ELSE 'Rage Click' END AS friction,
       rate, if(friction LIKE '%Error%', 'P1', 'P2') AS priority, if(sessions >= 100, 'high', 'medium') AS confidence
FROM (
    SELECT *, greatest(error_click_rate, script_error_rate, dead_click_rate, rage_click_rate) AS rate
    FROM top_friction_pages
)
WHERE rate > 0
