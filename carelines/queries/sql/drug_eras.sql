-- An era opens wherever no exposure, lengthened by the gap, is still running.
WITH exposures AS (
    SELECT DISTINCT c.cohort_id, c.gap_days, person_id AS subject_id, drug_exposure_id,
           drug_exposure_start_date AS first_day,
           greatest(first_day, coalesce(drug_exposure_end_date, first_day + days_supply, first_day + 1)) AS last_day
    FROM (SELECT *, unnest([drug_concept_id, drug_source_concept_id]) AS concept_id FROM drug_exposure)
    JOIN criteria_concepts c USING (concept_id)
    WHERE c.kind IN ('drug_class', 'new_user')
), edges AS (
    SELECT *, sum(step) OVER (PARTITION BY cohort_id, subject_id ORDER BY edge, step DESC, drug_exposure_id) AS running
    FROM (SELECT *, unnest([first_day, last_day + gap_days]) AS edge, unnest([1, -1]) AS step FROM exposures)
), numbered AS (
    SELECT *, count(*) FILTER (running = 1) OVER (PARTITION BY cohort_id, subject_id ORDER BY edge) AS era_no
    FROM edges WHERE step = 1
)
SELECT cohort_id, subject_id, min(first_day) AS era_start, max(last_day) AS era_end, count(*) AS exposures
FROM numbered
GROUP BY cohort_id, subject_id, era_no
