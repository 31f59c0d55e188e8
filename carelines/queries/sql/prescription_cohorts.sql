SELECT c.cohort_id AS class_id, person_id AS subject_id, drug_exposure_id, drug_concept_id,
       drug_exposure_start_date AS start_date, drug_exposure_end_date AS end_date, days_supply, c.unit_days
FROM drug_exposure JOIN criteria_concepts c ON c.concept_id = drug_concept_id
WHERE c.kind = 'drug_class' AND days_supply >= c.min_supply
