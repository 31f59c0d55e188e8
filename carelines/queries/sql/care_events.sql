SELECT 'conditions' AS source, person_id, condition_concept_id AS concept_id, condition_start_date AS event_date
FROM condition_occurrence
UNION ALL
SELECT 'drugs', person_id, drug_concept_id, drug_exposure_start_date FROM drug_exposure
UNION ALL
SELECT 'procedures', person_id, procedure_concept_id, procedure_date FROM procedure_occurrence
