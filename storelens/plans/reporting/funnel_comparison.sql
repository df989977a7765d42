-- uses: weekly_kpis
SELECT store_id, unnest([1, 2, 3, 4]) AS stage_no,
       unnest(['sessions', 'add_to_cart', 'begin_checkout', 'orders']) AS stage,
       unnest([c.sessions, c.add_to_cart, c.begin_checkout, c.orders]) AS current_count,
       unnest([p.sessions, p.add_to_cart, p.begin_checkout, p.orders]) AS previous_count,
       unnest([NULL, c.add_to_cart_rate, c.cart_to_checkout_rate, c.conversion_rate]) AS current_rate,
       unnest([NULL, p.add_to_cart_rate, p.cart_to_checkout_rate, p.conversion_rate]) AS previous_rate
FROM weekly_kpis c JOIN weekly_kpis p USING (store_id)
WHERE c.period = 'current' AND p.period = 'previous'
