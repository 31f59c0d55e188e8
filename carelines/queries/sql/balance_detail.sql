SELECT study_id, covariate_id, analysis_id AS covariate_analysis_id, covariate_name,
       abs(std_diff_before) AS abs_std_diff_before, abs(std_diff_after) AS abs_std_diff_after
FROM named_balance
