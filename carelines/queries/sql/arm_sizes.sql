SELECT p.study_id,
       nullif(count(*) FILTER (p.treatment = 1), 0) AS t_before,
       nullif(count(*) FILTER (p.treatment = 0), 0) AS c_before,
       nullif(count(*) FILTER (w.treatment = 1), 0) AS t_after,
       nullif(count(*) FILTER (w.treatment = 0), 0) AS c_after,
       sum(weight) FILTER (w.treatment = 0) AS c_weight
FROM scored_population p LEFT JOIN weighted_rows w USING (row_id)
GROUP BY p.study_id
