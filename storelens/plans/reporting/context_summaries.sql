-- The analysis contexts without their JSON text, whose formatting is not fixed.
-- uses: weekly_report, weekly_kpis, friction_summary
SELECT store_id, concat('analysis_context_', current_start, '_to_', current_end) AS document_name,
       ['analysis_rules', 'behavior_friction', 'behavior_pages', 'cro_candidates', 'current', 'previous', 'window']
           AS sections,
       roas, cpa, error_click_rate, len(top_pages)::INT AS pages, len(candidate_priorities)::INT AS candidates
FROM weekly_report JOIN weekly_kpis USING (store_id) JOIN friction_summary USING (store_id)
WHERE period = 'current'
