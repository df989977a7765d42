-- uses: weekly_kpis
SELECT store_id, kpi, kpi_value, rank() OVER (PARTITION BY kpi ORDER BY round(kpi_value, 9) DESC) AS kpi_rank,
       count(*) OVER (PARTITION BY kpi) AS ranked_stores, median(kpi_value) OVER (PARTITION BY kpi) AS fleet_median
FROM weekly_kpis
UNPIVOT (kpi_value FOR kpi IN (add_to_cart_rate, cart_to_checkout_rate, conversion_rate, roas, seo_ctr))
WHERE period = 'current'
