WITH cells AS (
    SELECT study_id, covariate_id, unnest([1, 2, 3, 4, 5, 6]) AS place,
           unnest([target_mean_before, comparator_mean_before, std_diff_before,
                   target_mean_after, comparator_mean_after, std_diff_after]) AS x,
           5 / unnest([t_before, c_before, NULL, t_after, c_after, NULL]) AS lowest
    FROM covariate_balance JOIN arm_sizes USING (study_id)
), rounded AS (
    SELECT *, round_even(round(if(x > 0 AND x < lowest - 1e-9, -lowest, x) * 1e10) / 1e7, 0) / 1000 AS shown FROM cells
)
SELECT study_id, covariate_id,
       max(shown) FILTER (place = 1) AS target_mean_before, max(shown) FILTER (place = 2) AS comparator_mean_before,
       max(shown) FILTER (place = 3) AS std_diff_before,
       max(shown) FILTER (place = 4) AS target_mean_after, max(shown) FILTER (place = 5) AS comparator_mean_after,
       max(shown) FILTER (place = 6) AS std_diff_after
FROM rounded
GROUP BY study_id, covariate_id
HAVING count(*) FILTER (shown != 0) = 6
