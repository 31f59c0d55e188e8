WITH pairs AS (SELECT DISTINCT target_id, comparator_id FROM comparison),
members AS (
    SELECT *, 1 AS treatment, comparator_id AS other_id FROM pairs JOIN new_user_cohorts ON cohort_id = target_id
    UNION ALL
    SELECT *, 0, target_id FROM pairs JOIN new_user_cohorts ON cohort_id = comparator_id
)
SELECT *, EXISTS (SELECT 1 FROM new_user_cohorts n WHERE n.cohort_id = m.other_id AND n.subject_id = m.subject_id)
           AS in_both
FROM members m
