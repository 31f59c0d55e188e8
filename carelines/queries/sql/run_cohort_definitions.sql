WITH coded AS (
    SELECT DISTINCT person_id AS who, set_name, condition_start_date AS seen
    FROM condition_occurrence JOIN concept_sets ON concept_id = condition_concept_id
    WHERE set_name IN ('prior_fracture', 'kidney', 'diagnosis')
    UNION
    SELECT person_id, set_name, drug_exposure_start_date
    FROM drug_exposure JOIN concept_sets ON concept_id = drug_concept_id WHERE set_name = 'steroid'
), entries AS (
    SELECT DISTINCT cohort_id, person_id AS subject_id, condition_start_date AS day,
           observation_period_start_date AS opens, observation_period_end_date AS closes
    FROM condition_occurrence
    JOIN criteria_concepts ON concept_id = condition_concept_id AND kind = 'outcome'
    JOIN observation_period USING (person_id)
    WHERE day BETWEEN opens AND closes
), spans AS (
    SELECT cohort_id, subject_id, day, least(day + 365, closes) AS last_day
    FROM entries LEFT JOIN person ON person_id = subject_id
    WHERE NOT EXISTS (SELECT 1 FROM coded WHERE who = subject_id AND set_name = 'prior_fracture'
                      AND seen >= opens AND day - seen BETWEEN 1 AND 180)
      AND coalesce(year(day) - year_of_birth >= 65, false)::INT
        + (EXISTS (SELECT 1 FROM coded WHERE who = subject_id AND set_name IN ('kidney', 'steroid')
                   AND seen >= opens AND day - seen BETWEEN 0 AND 365))::INT
        + (EXISTS (SELECT 1 FROM coded JOIN procedure_occurrence done ON done.person_id = who
                   WHERE who = subject_id AND set_name = 'diagnosis' AND seen BETWEEN opens AND day
                   AND procedure_date BETWEEN opens AND closes AND abs(procedure_date - seen) <= 90))::INT >= 2
), openings AS (
    SELECT DISTINCT cohort_id, subject_id, day FROM spans own
    WHERE NOT EXISTS (SELECT 1 FROM spans earlier WHERE earlier.cohort_id = own.cohort_id
                      AND earlier.subject_id = own.subject_id AND earlier.day < own.day AND earlier.last_day >= own.day)
)
SELECT cohort_id, subject_id, openings.day AS cohort_start_date, max(last_day) AS cohort_end_date,
       count(DISTINCT spans.day) AS entry_dates
FROM spans ASOF JOIN openings USING (cohort_id, subject_id, day)
GROUP BY ALL
