SELECT d.cohort_id, person_id AS subject_id, first_date AS cohort_start_date,
       max(observation_period_end_date) AS cohort_end_date
FROM first_diagnoses
JOIN person USING (person_id)
JOIN observation_period USING (person_id)
JOIN cohort_definition d ON d.kind = 'target' AND year(first_date) BETWEEN d.start_year AND d.end_year
WHERE gender_concept_id = 8532
  AND year(first_date) - year_of_birth >= 50
  AND first_date BETWEEN observation_period_start_date AND observation_period_end_date
GROUP BY ALL
