SELECT class_id, subject_id, 200000802::BIGINT AS covariate_id, 1::BIGINT AS covariate_value,
       min(drug_exposure_start_date) AS first_start, max(drug_exposure_end_date) AS last_end
FROM treatment_ends
JOIN drug_exposure ON person_id = subject_id
JOIN concept_ancestor ON descendant_concept_id = drug_concept_id
JOIN concept_set i ON i.concept_id = ancestor_concept_id
WHERE line = 1 AND i.set_name = 'steroid' AND NOT i.is_excluded
  AND drug_exposure_start_date < line_start AND drug_exposure_end_date >= line_start - 365
GROUP BY class_id, subject_id
HAVING last_end - first_start >= 90
