WITH entries AS (
    SELECT DISTINCT c.cohort_id, person_id AS subject_id, drug_exposure_start_date AS entry_date,
           observation_period_start_date AS period_start, observation_period_end_date AS period_end
    FROM drug_exposure
    JOIN observation_period USING (person_id)
    JOIN criteria_concepts c ON c.concept_id = drug_concept_id AND days_supply >= c.min_supply
    WHERE c.kind IN ('drug_class', 'new_user') AND entry_date BETWEEN period_start AND period_end
)
SELECT cohort_id, subject_id,
       (row_number() OVER (PARTITION BY cohort_id, subject_id ORDER BY entry_date, period_start, period_end DESC))::INT
           AS ordinal,
       entry_date, period_start, period_end
FROM entries
