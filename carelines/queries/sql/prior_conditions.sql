SELECT class_id, subject_id, i.set_name AS group_name, c.concept_id, c.concept_name, min(event_date) AS first_date
FROM starter_events e
JOIN concept c ON c.concept_id = e.concept_id
JOIN concept_ancestor ON descendant_concept_id = e.concept_id AND min_levels_of_separation > 2
JOIN concept_set i ON i.concept_id = ancestor_concept_id
WHERE source = 'conditions' AND days_before >= 1 AND i.set_name IN ('fracture', 'kidney') AND NOT i.is_excluded
GROUP BY ALL
