SELECT cohort_id, subject_id, first_day AS cohort_start_date, last_day AS cohort_end_date, period_end
FROM qualified_spans
WHERE kind = 'new_user' AND ordinal = 1
