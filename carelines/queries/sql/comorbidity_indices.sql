WITH covered AS (
    SELECT index_name, component, points, concept_id FROM comorbidity_item
    UNION
    SELECT index_name, component, points, descendant_concept_id
    FROM comorbidity_item JOIN concept_ancestor ON ancestor_concept_id = concept_id WHERE include_descendants
), illnesses AS (
    SELECT class_id, subject_id, index_name, component, max(points) AS points
    FROM treatment_ends
    JOIN condition_occurrence ON person_id = subject_id AND condition_start_date <= line_start
    JOIN covered ON concept_id = condition_concept_id
    WHERE line = 1 GROUP BY ALL
), defined AS (
    SELECT (count(DISTINCT component) FILTER (index_name = 'charlson'))::BIGINT AS charlson_components,
           (count(DISTINCT component) FILTER (index_name = 'dcsi'))::BIGINT AS dcsi_components,
           (count(DISTINCT component) FILTER (index_name = 'chads2_vasc'))::BIGINT AS chads2_vasc_components
    FROM comorbidity_item
), scores AS (
    SELECT class_id, subject_id, line_start AS index_date,
           sum(if(index_name = 'charlson', points, 0))::BIGINT AS charlson,
           sum(if(index_name = 'dcsi', points, 0))::BIGINT AS dcsi,
           (sum(if(index_name = 'chads2_vasc', points, 0)) + max((gender_concept_id = 8532)::INT
               + (year(line_start) - year_of_birth >= 65)::INT + (year(line_start) - year_of_birth >= 75)::INT))::BIGINT
               AS chads2_vasc
    FROM treatment_ends LEFT JOIN illnesses USING (class_id, subject_id) JOIN person ON person_id = subject_id
    WHERE line = 1 GROUP BY class_id, subject_id, line_start
)
SELECT * FROM scores, defined
