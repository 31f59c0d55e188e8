SELECT * FROM study_cohorts_from_specs
