SELECT * EXCLUDE (episode_days) FROM outcome_episodes WHERE episode_days = 365
