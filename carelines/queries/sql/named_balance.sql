SELECT b.*, (covariate_id - 1000 * code)::INT AS analysis_id,
       if(analysis_id = 3, (5 * code) || '-' || (5 * code + 4), concept_name) AS covariate_name
FROM (SELECT *, (covariate_id - (covariate_id % 1000 + 1000) % 1000) // 1000 AS code FROM covariate_balance) b
LEFT JOIN concept ON concept_id = code
