WITH entries AS (
    SELECT 'person' AS table_name, person_id, NULL::BIGINT AS concept_id, NULL::DATE AS event_date,
           false AS reversed, t::VARCHAR AS content
    FROM person t
    UNION ALL
    SELECT 'observation_period', person_id, NULL, NULL,
           observation_period_end_date < observation_period_start_date, t::VARCHAR
    FROM observation_period t
    UNION ALL
    SELECT 'drug_exposure', person_id, drug_concept_id, drug_exposure_start_date,
           drug_exposure_end_date < drug_exposure_start_date, t::VARCHAR
    FROM drug_exposure t
    UNION ALL
    SELECT 'condition_occurrence', person_id, condition_concept_id, condition_start_date,
           condition_end_date < condition_start_date, t::VARCHAR
    FROM condition_occurrence t
    UNION ALL
    SELECT 'procedure_occurrence', person_id, procedure_concept_id, procedure_date, false, t::VARCHAR
    FROM procedure_occurrence t
), judged AS (
    SELECT *,
           person_id NOT IN (SELECT person_id FROM person) AS no_person,
           concept_id IS NOT NULL AND concept_id NOT IN (SELECT concept_id FROM concept) AS no_concept,
           event_date IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM observation_period o
               WHERE o.person_id = e.person_id
                 AND e.event_date BETWEEN observation_period_start_date AND observation_period_end_date
           ) AS no_period
    FROM entries e
)
SELECT table_name,
       count(content) AS row_count,
       count(content) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (no_person) AS unknown_person,
       count(*) FILTER (no_concept) AS unknown_concept,
       count(*) FILTER (reversed) AS reversed_dates,
       count(*) FILTER (no_period) AS unobserved
FROM unnest(['person', 'observation_period', 'drug_exposure', 'condition_occurrence', 'procedure_occurrence'])
     AS listed(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
