SELECT *, event_name IN (
           'view_product', 'select_variant', 'variant_error', 'add_to_cart', 'open_cart', 'remove_from_cart',
           'apply_coupon', 'coupon_error', 'begin_checkout', 'checkout_error', 'purchase', 'open_quote_form',
           'submit_quote', 'upload_drawing', 'download_spec', 'open_installation_guide', 'shipping_estimate',
           'financing_click', 'contact_support') IS TRUE AS accepted
FROM (
    SELECT plan_id, (generate_subscripts(plan_events, 1) - 1)::INT AS event_index, store_id,
           unnest(plan_events) AS event_name
    FROM tracking_plans
)
