-- uses: tracking_event_audit, tracking_tag_audit
WITH planned_events AS (
    SELECT plan_id, list(event_name ORDER BY event_index) FILTER (accepted) AS passed,
           list(concat('Event is not in the allowlist: ', event_name) ORDER BY event_index)
               FILTER (NOT accepted) AS issues
    FROM tracking_event_audit
    GROUP BY ALL
), planned_tags AS (
    SELECT plan_id, list(tag_key ORDER BY tag_index) FILTER (verdict = 'accepted') AS passed,
           list(concat(if(verdict = 'not_allowed', 'Custom tag is not in the allowlist: ',
                          'PII-like custom tag is prohibited: '), tag_key) ORDER BY tag_index)
               FILTER (verdict <> 'accepted') AS issues
    FROM tracking_tag_audit
    GROUP BY ALL
)
SELECT plan_id, store_id,
       if(setup.plus_plan AND setup.app_installed AND setup.js_enabled AND setup.pixel_verified,
          'full', 'storefront_only') AS capture_status,
       list_concat(if(setup.app_installed, [], ['app_installed']), if(setup.js_enabled, [], ['js_enabled']),
                   if(setup.consent_mode_configured, [], ['consent_mode_configured']),
                   if(capture_status = 'full', [], ['storefront_only'])) AS warnings,
       coalesce(e.issues, []) || coalesce(t.issues, []) AS issues,
       coalesce(e.passed, []) AS accepted_events, coalesce(t.passed, []) AS accepted_tags,
       e.issues IS NULL AND t.issues IS NULL AS safe_to_deploy
FROM tracking_plans LEFT JOIN planned_events e USING (plan_id) LEFT JOIN planned_tags t USING (plan_id)
