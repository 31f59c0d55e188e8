WITH effects AS (
    SELECT *,
           count(DISTINCT analysis_id) OVER (PARTITION BY database_id, target_id, comparator_id, outcome_id) AS kinds,
           [if(x < 5 AND x != 0, '<5', format('{:,}', x)) FOR x IN [target_subjects, comparator_subjects]] AS texts
    FROM (SELECT DISTINCT * FROM site_estimate WHERE subgroup IS NOT NULL AND analysis_id IN (1, 2))
)
SELECT database_id, target_id, comparator_id, outcome_id, subgroup, replace(subgroup, 'Subgroup: ', '') AS "label",
       coalesce(a.texts, b.texts)[1] AS target_subjects, coalesce(a.texts, b.texts)[2] AS comparator_subjects,
       a.rr AS on_treatment_rrr, a.p AS on_treatment_p, b.rr AS intent_rrr, b.p AS intent_p
FROM (SELECT * FROM effects WHERE analysis_id = 1) a
FULL JOIN (SELECT * FROM effects WHERE analysis_id = 2) b
    USING (database_id, target_id, comparator_id, outcome_id, subgroup, kinds)
WHERE kinds = 1 OR (a.analysis_id = 1 AND b.analysis_id = 2)
