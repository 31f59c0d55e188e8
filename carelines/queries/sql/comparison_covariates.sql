WITH members AS (
    SELECT target_id, comparator_id, subject_id, treatment, cohort_start_date,
           count(*) OVER (PARTITION BY target_id, comparator_id) AS pair_size
    FROM pair_members WHERE NOT in_both
), covered AS (
    SELECT * FROM listed_ids
    UNION
    SELECT target_id, comparator_id, purpose, descendant_concept_id
    FROM listed_ids JOIN concept_ancestor ON ancestor_concept_id = id
), codes AS (
    SELECT m.*, unnest([1, 3, 4, 5]) AS analysis_id,
           unnest([gender_concept_id, floor((year(cohort_start_date) - year_of_birth) / 5)::BIGINT,
                   race_concept_id, ethnicity_concept_id]) AS code
    FROM members m JOIN person ON person_id = subject_id
    UNION
    SELECT m.*, if(source = 'drugs', 410, 210), ancestor_concept_id
    FROM members m
    JOIN care_events ON person_id = subject_id AND cohort_start_date - event_date BETWEEN 0 AND 365
    JOIN concept_ancestor ON descendant_concept_id = concept_id
    WHERE source != 'procedures' AND concept_id != 0
), allowed AS (
    SELECT * FROM codes f
    WHERE (code != 0 OR analysis_id = 3) AND (analysis_id < 210 OR (
        NOT EXISTS (SELECT 1 FROM covered c WHERE c.target_id = f.target_id AND c.comparator_id = f.comparator_id
                    AND purpose = 'excluded' AND id = code)
        AND (EXISTS (SELECT 1 FROM covered c WHERE c.target_id = f.target_id AND c.comparator_id = f.comparator_id
                     AND purpose = 'included' AND id = code)
             OR NOT EXISTS (SELECT 1 FROM covered c WHERE c.target_id = f.target_id
                            AND c.comparator_id = f.comparator_id AND purpose = 'included'))))
)
SELECT target_id, comparator_id, subject_id, 1000 * code + analysis_id AS covariate_id, treatment
FROM allowed
QUALIFY 1000 * count(*) OVER (PARTITION BY target_id, comparator_id, code, analysis_id) >= pair_size
