SELECT t.class_id, t.subject_id, e.source, e.concept_id, e.event_date, t.line_start - e.event_date AS days_before
FROM treatment_ends t JOIN care_events e ON e.person_id = t.subject_id
WHERE t.line = 1 AND days_before BETWEEN 0 AND 365
