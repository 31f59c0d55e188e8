SELECT d.cohort_id, d.kind, d.gap_days, d.criterion.min_supply, d.criterion.unit_days, s.concept_id
FROM (SELECT *, unnest(criteria) AS criterion FROM cohort_definition) d
JOIN concept_sets s ON s.set_name = d.criterion.set_name
