-- Each figure is a fraction of whole millionths, rounded half to even in integer arithmetic.
-- uses: weekly_kpis
WITH fractions AS (
    SELECT store_id, period_end,
           unnest(['revenue', 'orders', 'sessions', 'conversion_rate', 'ad_spend', 'cpa', 'seo_clicks', 'seo_ctr'])
               AS figure,
           unnest([100, 1, 1, 10000, 100, 100, 1, 10000]) AS scale,
           (unnest([revenue, orders, sessions, orders, ad_spend, ad_spend, seo_clicks, seo_clicks]) * 1e6)::HUGEINT
               AS top,
           nullif((unnest([1, 1, 1, sessions, 1, ad_conversions, 1, seo_impressions]) * 1e6)::HUGEINT, 0) AS bottom
    FROM weekly_kpis
    WHERE period = 'current'
), rounded AS (
    SELECT *, abs(top * scale) // abs(bottom) AS whole, 2 * (abs(top * scale) % abs(bottom)) - abs(bottom) AS excess,
           sign(top * bottom) * (whole + (excess > 0 OR (excess = 0 AND whole % 2 = 1))::INT) AS units,
           if(scale = 1, units::VARCHAR, (units::DECIMAL(30, 0) * 0.01)::VARCHAR) AS label
    FROM fractions
)
SELECT store_id, concat(period_end - 6, ' to ', period_end) AS report_period,
       concat(period_end - 13, ' to ', period_end - 7) AS comparison_period,
       max(label) FILTER (figure = 'revenue') AS revenue, max(label) FILTER (figure = 'orders') AS orders,
       max(label) FILTER (figure = 'sessions') AS sessions,
       coalesce(max(label) FILTER (figure = 'conversion_rate'), '0.00') || '%' AS conversion_rate,
       max(label) FILTER (figure = 'ad_spend') AS ad_spend,
       coalesce(max(label) FILTER (figure = 'cpa'), 'n/a') AS cpa,
       max(label) FILTER (figure = 'seo_clicks') AS seo_clicks,
       coalesce(max(label) FILTER (figure = 'seo_ctr'), '0.00') || '%' AS seo_ctr
FROM rounded
GROUP BY store_id, period_end
