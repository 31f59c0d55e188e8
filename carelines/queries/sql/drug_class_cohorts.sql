-- A merged span runs from a start that no other span reaches over to the next end that none reaches over.
WITH spans AS (SELECT * FROM qualified_spans WHERE kind = 'drug_class'),
starts AS (
    SELECT * FROM spans s WHERE NOT EXISTS (
        SELECT 1 FROM spans o WHERE o.cohort_id = s.cohort_id AND o.subject_id = s.subject_id
        AND o.first_day < s.first_day AND o.last_day >= s.first_day)
), ends AS (
    SELECT DISTINCT cohort_id, subject_id, last_day FROM spans s WHERE NOT EXISTS (
        SELECT 1 FROM spans o WHERE o.cohort_id = s.cohort_id AND o.subject_id = s.subject_id
        AND o.first_day <= s.last_day AND o.last_day > s.last_day)
)
SELECT cohort_id, subject_id, s.first_day AS cohort_start_date, min(e.last_day) AS cohort_end_date
FROM starts s JOIN ends e USING (cohort_id, subject_id)
WHERE e.last_day >= s.first_day
GROUP BY ALL
