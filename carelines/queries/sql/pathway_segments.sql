WITH spans AS (
    SELECT t.cohort_id AS target_id, subject_id, class_bit,
           s.cohort_start_date AS first_day, s.cohort_end_date + 1 AS day_after
    FROM target_cohorts t
    JOIN drug_class_cohorts s USING (subject_id)
    JOIN drug_classes c ON c.class_id = s.cohort_id
    WHERE s.cohort_start_date BETWEEN t.cohort_start_date AND t.cohort_end_date
), pieces AS (
    SELECT *, lead(segment_start) OVER (PARTITION BY target_id, subject_id ORDER BY segment_start) AS segment_end
    FROM (SELECT DISTINCT target_id, subject_id, unnest([first_day, day_after]) AS segment_start FROM spans)
)
SELECT target_id, subject_id, segment_start, segment_end, bit_or(class_bit) AS combo_id
FROM pieces JOIN spans USING (target_id, subject_id)
WHERE first_day <= segment_start AND segment_end <= day_after
GROUP BY ALL
