SELECT * EXCLUDE (last_step) FROM population_candidates WHERE last_step = 4
