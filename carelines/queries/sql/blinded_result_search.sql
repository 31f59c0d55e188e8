SELECT d.cohort_id AS exposure_id, database_id, target_id, comparator_id, outcome_id,
       if(d.cohort_id = target_id, 'target', 'comparator') AS arm,
       if(target_subjects < 5 AND target_subjects != 0, -5, target_subjects) AS target_subjects,
       if(comparator_subjects < 5 AND comparator_subjects != 0, -5, comparator_subjects) AS comparator_subjects,
       NULL::DOUBLE AS rr, NULL::DOUBLE AS ci95_lb, NULL::DOUBLE AS ci95_ub, NULL::DOUBLE AS p,
       NULL::DOUBLE AS log_rr, NULL::DOUBLE AS se_log_rr
FROM main_effects
JOIN comparison_outcomes USING (target_id, comparator_id, outcome_id)
JOIN cohort_definition d ON d.kind = 'new_user' AND d.cohort_id IN (target_id, comparator_id)
WHERE of_interest AND analysis_id = 1
