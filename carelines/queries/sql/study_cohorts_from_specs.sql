SELECT * FROM target_cohorts
UNION ALL SELECT * FROM drug_class_cohorts
UNION ALL SELECT * EXCLUDE (period_end) FROM new_user_cohorts
UNION ALL SELECT * FROM outcome_cohorts
