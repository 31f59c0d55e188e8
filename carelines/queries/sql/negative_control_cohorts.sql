SELECT d.cohort_id, e.person_id AS subject_id, e.event_date AS cohort_start_date, e.event_date AS cohort_end_date
FROM care_events e
JOIN concept_ancestor a ON a.descendant_concept_id = e.concept_id
JOIN cohort_definition d ON d.cohort_id = a.ancestor_concept_id
WHERE d.kind = 'negative_control' AND e.source != 'drugs'
