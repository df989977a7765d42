-- uses: dated_traffic
SELECT *, begin_checkout / nullif(add_to_cart, 0) AS cart_to_checkout_rate,
       greatest(add_to_cart - begin_checkout, 0) AS lost_carts,
       (row_number() OVER (PARTITION BY store_id ORDER BY lost_carts DESC, landing_page))::INT AS loss_rank
FROM (
    SELECT store_id, landing_page,
           sum(if(dimension_values[3] = 'add_to_cart', numbers[1], 0))::DOUBLE AS add_to_cart,
           sum(if(dimension_values[3] = 'begin_checkout', numbers[1], 0))::DOUBLE AS begin_checkout
    FROM dated_traffic
    WHERE record_type = 'funnel_event' AND is_current AND dimension_values[3] IN ('add_to_cart', 'begin_checkout')
    GROUP BY ALL
)
