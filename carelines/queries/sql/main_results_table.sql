-- Numbers are rounded as they are written, with halves going up.
WITH worded AS (
    SELECT *, [if(x <= 100, round(try_cast(x::VARCHAR AS DECIMAL(38, 25)), 2)::VARCHAR, 'NA')
               FOR x IN [rr, ci95_lb, ci95_ub, p]] AS texts
    FROM main_effects JOIN comparison_outcomes USING (target_id, comparator_id, outcome_id)
    WHERE of_interest
)
SELECT database_id, target_id, comparator_id, outcome_id, analysis_id,
       outcome_name || ' risk in new-users of ' || lower(target_name[1]) || target_name[2:] || ' versus '
           || lower(comparator_name[1]) || comparator_name[2:] || ' in the ' || database_id || ' database' AS title,
       texts[1] || ' (' || texts[2] || ' - ' || texts[3] || ')' AS hazard_ratio, texts[4] AS p_text, direction
FROM worded
