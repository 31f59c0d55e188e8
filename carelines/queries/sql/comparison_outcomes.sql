WITH outcomes AS (
    SELECT target_id, comparator_id, id AS outcome_id, true AS listed FROM listed_ids WHERE purpose = 'outcome'
    UNION ALL
    SELECT target_id, comparator_id, cohort_id, false
    FROM comparison JOIN cohort_definition ON kind = 'negative_control'
)
SELECT target_id, comparator_id, outcome_id, bool_or(listed) AS of_interest,
       t.cohort_name AS target_name, c.cohort_name AS comparator_name, o.cohort_name AS outcome_name
FROM outcomes
LEFT JOIN cohort_definition t ON t.cohort_id = target_id
LEFT JOIN cohort_definition c ON c.cohort_id = comparator_id
LEFT JOIN cohort_definition o ON o.cohort_id = outcome_id
GROUP BY ALL
