-- Each factor gets its own change, half of what it shares with one other, and a third of what all share.
-- uses: weekly_kpis
WITH changes AS (
    SELECT c.store_id, c.period_end AS current_end, c.revenue, p.revenue AS previous_revenue,
           p.sessions AS s, p.conversion_rate AS r, p.aov AS v,
           c.sessions - p.sessions AS ds, c.conversion_rate - p.conversion_rate AS dr, c.aov - p.aov AS dv
    FROM weekly_kpis c JOIN weekly_kpis p ON p.store_id = c.store_id
    WHERE c.period = 'current' AND p.period = 'previous'
)
SELECT store_id, current_end, revenue, previous_revenue, revenue - previous_revenue AS revenue_change,
       ds * (r * v + (dr * v + r * dv) / 2 + dr * dv / 3) AS sessions_effect,
       dr * (s * v + (ds * v + s * dv) / 2 + ds * dv / 3) AS conversion_rate_effect,
       dv * (s * r + (ds * r + s * dr) / 2 + ds * dr / 3) AS aov_effect
FROM changes
