SELECT study_id, count(*) AS covariates,
       min(abs(std_diff_before)) AS min_before, max(abs(std_diff_before)) AS max_before,
       min(abs(std_diff_after)) AS min_after, max(abs(std_diff_after)) AS max_after
FROM covariate_balance
GROUP BY study_id
