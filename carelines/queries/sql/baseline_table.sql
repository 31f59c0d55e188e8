WITH placed AS (
    SELECT b.*, list_position([3, 1, 4, 5, 210, 410], analysis_id) AS section_no,
           regexp_replace(covariate_name, '^.*: ', '', 's') AS short,
           (SELECT min(item_id) FROM concept_set i
            WHERE i.concept_id = b.code AND NOT is_excluded
              AND set_name = CASE analysis_id WHEN 210 THEN 'table_history' WHEN 410 THEN 'table_drugs' END) AS item
    FROM named_balance b
)
SELECT study_id, (row_number() OVER (PARTITION BY study_id ORDER BY section_no, item, covariate_id))::INT AS row_no,
       ['Age group', 'Gender: female', 'Race', 'Ethnicity', 'Medical history', 'Medication use'][section_no] AS section,
       covariate_id, if(short = upper(short), short[1] || lower(short[2:]), short) AS "label",
       100 * target_mean_before AS target_pct_before, 100 * comparator_mean_before AS comparator_pct_before,
       std_diff_before,
       100 * target_mean_after AS target_pct_after, 100 * comparator_mean_after AS comparator_pct_after,
       std_diff_after
FROM placed
WHERE analysis_id IN (3, 4, 5) OR covariate_id = 8532001 OR item IS NOT NULL
