WITH outcome_dates AS (SELECT * FROM outcome_cohorts UNION SELECT * FROM negative_control_cohorts),
windows AS (
    SELECT *, unnest([1, 2]) AS analysis_id, unnest([cohort_end_date, period_end]) AS window_end
    FROM comparison_outcomes JOIN pair_members USING (target_id, comparator_id)
)
SELECT target_id, comparator_id, outcome_id, analysis_id, w.subject_id, treatment, w.cohort_start_date,
       count(DISTINCT o.cohort_start_date)
           FILTER (o.cohort_start_date BETWEEN w.cohort_start_date + 1 AND window_end) AS outcome_count,
       (coalesce(min(o.cohort_start_date) FILTER (o.cohort_start_date BETWEEN w.cohort_start_date + 1 AND window_end),
                 window_end) - w.cohort_start_date)::INT AS survival_time,
       CASE WHEN in_both THEN 1 WHEN min(o.cohort_start_date) < w.cohort_start_date THEN 2
            WHEN window_end <= w.cohort_start_date THEN 3 ELSE 4 END AS last_step
FROM windows w LEFT JOIN outcome_dates o ON o.cohort_id = w.outcome_id AND o.subject_id = w.subject_id
GROUP BY target_id, comparator_id, outcome_id, analysis_id, w.subject_id, treatment, w.cohort_start_date,
         window_end, in_both
