-- uses: weekly_kpis, daily_metrics_upsert, yielded_days
WITH readers(kpi, feeds) AS (VALUES
    ('revenue', ['shopify']), ('orders', ['shopify']), ('aov', ['shopify']), ('conversion_rate', ['shopify', 'ga4']),
    ('sessions', ['ga4']), ('add_to_cart', ['ga4']), ('begin_checkout', ['ga4']),
    ('add_to_cart_rate', ['ga4']), ('checkout_rate', ['ga4']), ('cart_to_checkout_rate', ['ga4']),
    ('ad_spend', ['google_ads']), ('ad_clicks', ['google_ads']), ('ad_conversions', ['google_ads']),
    ('ad_conversion_value', ['google_ads']), ('roas', ['google_ads']), ('cpa', ['google_ads']),
    ('seo_clicks', ['gsc']), ('seo_impressions', ['gsc']), ('seo_ctr', ['gsc'])
), quotients(kpi, dividend, divisor) AS (VALUES
    ('add_to_cart_rate', 'add_to_cart', 'sessions'), ('checkout_rate', 'begin_checkout', 'sessions'),
    ('cart_to_checkout_rate', 'begin_checkout', 'add_to_cart'), ('conversion_rate', 'orders', 'sessions'),
    ('aov', 'revenue', 'orders'), ('roas', 'ad_conversion_value', 'ad_spend'), ('cpa', 'ad_spend', 'ad_conversions'),
    ('seo_ctr', 'seo_clicks', 'seo_impressions')
), published AS (
    FROM weekly_kpis
    UNPIVOT INCLUDE NULLS (published_value FOR kpi IN (COLUMNS(* EXCLUDE (store_id, period, period_start, period_end))))
), measures AS (
    FROM daily_metrics_upsert
    UNPIVOT INCLUDE NULLS (amount FOR kpi IN (COLUMNS(* EXCLUDE (store_id, feed, metric_date, run_id, status))))
), sums AS (
    SELECT store_id, period, kpi, coalesce(sum(amount::DECIMAL(38, 12)), 0)::DOUBLE AS corrected_value
    FROM published JOIN readers USING (kpi) JOIN measures USING (store_id, kpi)
    WHERE feeds = [feed] AND status IN ('complete', 'valid_zero') AND metric_date BETWEEN period_start AND period_end
    GROUP BY ALL
), corrected AS (
    FROM sums
    UNION ALL
    SELECT store_id, period, q.kpi, a.corrected_value / nullif(b.corrected_value, 0)
    FROM sums a JOIN sums b USING (store_id, period) JOIN quotients q ON a.kpi = dividend AND b.kpi = divisor
), figures AS (
    FROM published JOIN corrected USING (store_id, period, kpi)
), trends AS (
    SELECT store_id, kpi,
           [CASE WHEN pair[1] IS NULL OR pair[2] IS NULL THEN 'unknown'
                 WHEN abs(pair[1] - pair[2]) <= 1e-9 * greatest(abs(pair[1]), abs(pair[2])) THEN 'flat'
                 WHEN pair[1] > pair[2] THEN 'up' ELSE 'down' END
            FOR pair IN [[c.published_value, p.published_value], [c.corrected_value, p.corrected_value]]] AS found
    FROM figures c JOIN figures p USING (store_id, kpi)
    WHERE c.period = 'current' AND p.period = 'previous'
)
SELECT store_id, period, kpi, period_start, period_end, published_value, corrected_value,
       (SELECT list(DISTINCT run_id ORDER BY run_id) FROM yielded_days d
        WHERE is_current AND d.store_id = f.store_id AND list_contains(feeds, d.feed)
          AND metric_date BETWEEN period_start AND period_end) AS run_ids,
       found[1] AS published_trend, found[2] AS corrected_trend
FROM figures f JOIN trends USING (store_id, kpi) JOIN readers USING (kpi)
WHERE coalesce(abs(published_value - corrected_value) > 1e-9 * greatest(abs(published_value), abs(corrected_value)),
               (published_value IS NULL) <> (corrected_value IS NULL))
