SELECT cohort_id AS class_id, cohort_name, long_acting, stop_group, if(long_acting, 365, 180) AS stop_days,
       1::BIGINT << (row_number() OVER (ORDER BY cohort_id) - 1) AS class_bit
FROM cohort_definition
WHERE kind = 'drug_class'
