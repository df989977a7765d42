-- uses: weekly_kpis, friction_summary, top_friction_pages, candidate_rankings
SELECT store_id, c.period_start AS current_start, c.period_end AS current_end,
       c.revenue, c.orders, c.sessions, c.conversion_rate,
       p.revenue AS previous_revenue, p.orders AS previous_orders, p.sessions AS previous_sessions,
       p.conversion_rate AS previous_conversion_rate, f.sessions AS behavior_sessions, f.status AS evidence_status,
       coalesce(urls, []) AS top_pages, coalesce(priorities, []) AS candidate_priorities
FROM weekly_kpis c
JOIN weekly_kpis p USING (store_id)
JOIN friction_summary f USING (store_id)
LEFT JOIN (SELECT store_id, list(canonical_url ORDER BY page_rank) AS urls FROM top_friction_pages GROUP BY ALL)
     USING (store_id)
LEFT JOIN (SELECT store_id, list(priority ORDER BY page_rank) AS priorities FROM candidate_rankings GROUP BY ALL)
     USING (store_id)
WHERE c.period = 'current' AND p.period = 'previous'
