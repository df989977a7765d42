-- The open tracking gaps without their messages, whose wording is not fixed.
-- uses: tracking_plan_audit
WITH numbered AS (
    SELECT store_id, plan_id, submitted_at, setup, warnings,
           row_number() OVER (PARTITION BY store_id ORDER BY submitted_at DESC, plan_id DESC) AS age
    FROM tracking_plans JOIN tracking_plan_audit USING (plan_id, store_id)
), streaks AS (
    SELECT * FROM (SELECT *, unnest(warnings) AS warning FROM numbered)
    QUALIFY row_number() OVER (PARTITION BY store_id, warning ORDER BY age) = age
)
SELECT store_id, warning, arg_min(plan_id, age) AS plan_id, count(*) AS open_plans, min(submitted_at) AS open_since,
       arg_min(if(warning <> 'storefront_only', [warning], list_concat(
           if(setup.plus_plan, [], ['plus_plan']), if(setup.app_installed, [], ['app_installed']),
           if(setup.js_enabled, [], ['js_enabled']), if(setup.pixel_verified, [], ['pixel_verified'])
       )), age) AS unconfirmed
FROM streaks
GROUP BY store_id, warning
