WITH findings AS (
    SELECT DISTINCT person_id, set_name, condition_start_date AS event_date,
           gender_concept_id = 8532 AND year(condition_start_date) - year_of_birth >= 50 AS eligible
    FROM condition_occurrence
    JOIN concept_sets ON concept_id = condition_concept_id
    LEFT JOIN person USING (person_id)
), taken AS (
    SELECT DISTINCT person_id, set_name, drug_exposure_start_date AS event_date
    FROM drug_exposure JOIN concept_sets ON concept_id = drug_concept_id
), tested AS (
    SELECT e.*, d.kind,
           EXISTS (SELECT 1 FROM findings f WHERE f.person_id = e.subject_id AND f.set_name = 'diagnosis'
                   AND f.event_date BETWEEN e.period_start AND e.entry_date) AS diagnosed,
           EXISTS (SELECT 1 FROM findings f WHERE f.person_id = e.subject_id AND f.set_name = 'diagnosis'
                   AND f.eligible AND f.event_date BETWEEN e.period_start AND e.entry_date) AS rule_0,
           NOT EXISTS (SELECT 1 FROM taken t WHERE t.person_id = e.subject_id AND t.set_name = d.barred_set
                       AND t.event_date BETWEEN e.period_start AND e.entry_date) AS rule_1,
           NOT EXISTS (SELECT 1 FROM findings f WHERE f.person_id = e.subject_id AND f.set_name = 'prior_fracture'
                       AND f.event_date BETWEEN e.period_start AND e.entry_date) AS rule_2
    FROM cohort_entry_events e JOIN cohort_definition d USING (cohort_id)
)
SELECT cohort_id, subject_id, ordinal, entry_date, period_end,
       if(kind = 'drug_class', diagnosed::INT, rule_0::INT + 2 * rule_1::INT + 4 * rule_2::INT)::BIGINT AS rule_mask,
       if(kind = 'drug_class', diagnosed, rule_0 AND rule_1 AND rule_2) AS qualified
FROM tested
