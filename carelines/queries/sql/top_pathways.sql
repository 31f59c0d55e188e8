SELECT target_id,
       (row_number() OVER (PARTITION BY target_id
                           ORDER BY p.persons DESC, step_1, step_2 NULLS FIRST, step_3 NULLS FIRST))::INT AS path_rank,
       cohort_name AS target_name, step_1, step_2, step_3,
       if(p.persons < 5, -5, p.persons) AS persons,
       if(p.persons < 5, NULL, p.persons / sum(p.persons) OVER (PARTITION BY target_id)) AS share
FROM cleaned_pathways p JOIN cohort_definition ON cohort_id = target_id
QUALIFY path_rank <= 10
