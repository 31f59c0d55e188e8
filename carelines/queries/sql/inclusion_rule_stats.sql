WITH counted AS (
    SELECT 0 AS mode_id, * FROM inclusion_masks
    UNION ALL
    SELECT 1, * FROM inclusion_masks
    QUALIFY row_number() OVER (
        PARTITION BY cohort_id, subject_id
        ORDER BY bit_count(rule_mask) DESC,
                 CASE WHEN rule_mask & 1 > 0 THEN 0 WHEN rule_mask & 2 > 0 THEN 1 ELSE 2 END, ordinal) = 1
), rules AS (
    SELECT cohort_id, unnest(if(kind = 'new_user', [0, 1, 2], [0])) AS rule_id, if(kind = 'new_user', 7, 1) AS every
    FROM cohort_definition
)
SELECT cohort_id, mode_id, rule_id,
       count(*) AS base_count,
       count(*) FILTER (rule_mask & (1 << rule_id) > 0) AS passed_count,
       count(*) FILTER (rule_mask = every - (1 << rule_id)) AS gain_count,
       count(*) FILTER (qualified) AS final_count
FROM counted JOIN rules USING (cohort_id)
GROUP BY ALL
