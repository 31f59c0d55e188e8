WITH findings AS (
    SELECT DISTINCT person_id, set_name, condition_occurrence_id, condition_start_date AS event_date
    FROM condition_occurrence JOIN concept_sets ON concept_id = condition_concept_id
), taken AS (
    SELECT DISTINCT person_id, set_name, drug_exposure_start_date AS event_date
    FROM drug_exposure JOIN concept_sets ON concept_id = drug_concept_id
), tested AS (
    SELECT e.*,
           (SELECT count(*) FROM findings f WHERE f.person_id = e.subject_id AND f.set_name = 'diagnosis'
            AND f.event_date BETWEEN e.period_start AND e.entry_date) >= 2
           AND NOT EXISTS (SELECT 1 FROM taken t WHERE t.person_id = e.subject_id AND t.set_name = d.barred_set
                           AND t.event_date BETWEEN e.entry_date - 365 AND e.entry_date)
           AND NOT EXISTS (SELECT 1 FROM findings f WHERE f.person_id = e.subject_id AND f.set_name = 'prior_fracture'
                           AND f.event_date BETWEEN e.period_start AND e.entry_date) AS qualified
    FROM cohort_entry_events e JOIN cohort_definition d USING (cohort_id)
    WHERE kind = 'new_user' AND entry_date BETWEEN period_start + 365 AND period_end - 30
)
SELECT cohort_id, subject_id,
       first(entry_date ORDER BY ordinal) FILTER (qualified) AS cohort_start_date,
       first(least(era_end, period_end) ORDER BY ordinal) FILTER (qualified) AS cohort_end_date,
       count(*) AS entries, count(*) FILTER (qualified) AS qualified_entries
FROM tested JOIN drug_eras USING (cohort_id, subject_id)
WHERE entry_date BETWEEN era_start AND era_end
GROUP BY ALL HAVING qualified_entries > 0
