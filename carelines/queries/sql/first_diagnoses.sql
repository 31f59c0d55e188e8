SELECT person_id, min(condition_start_date) AS first_date
FROM condition_occurrence
WHERE condition_concept_id IN (SELECT concept_id FROM concept_sets WHERE set_name = 'diagnosis')
GROUP BY person_id
