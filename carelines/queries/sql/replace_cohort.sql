SELECT * EXCLUDE (episode_days)
FROM outcome_episodes
WHERE episode_days = if(cohort_id = (SELECT min(cohort_id) FROM cohort_definition WHERE kind = 'outcome'), 180, 365)
