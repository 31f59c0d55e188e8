WITH cutoffs AS (
    SELECT study_id, round(quantile_cont(survival_time, 0.9), 6) AS cutoff FROM weighted_rows GROUP BY study_id
), grid AS (
    SELECT study_id, unnest(generate_series(0, floor(cutoff)::INT,
               CASE WHEN cutoff <= 300 THEN 50 WHEN cutoff <= 600 THEN 100 ELSE 250 END))::INT AS moment
    FROM cutoffs
), at_risk AS (
    SELECT study_id, moment, count(*) FILTER (treatment = 1 AND survival_time >= moment) AS t_n,
           count(*) FILTER (treatment = 0 AND survival_time >= moment) AS c_n
    FROM grid JOIN weighted_rows USING (study_id)
    GROUP BY ALL
), curves AS (
    SELECT study_id, treatment, survival_time,
           [round_even(round(x * 1e10) / 1e6, 0) / 1e4 FOR x IN [survival, survival_lb, survival_ub]] AS shown
    FROM weighted_kaplan_meier
), moments AS (
    SELECT * FROM grid
    UNION
    SELECT study_id, survival_time FROM curves JOIN cutoffs USING (study_id) WHERE survival_time <= cutoff
), merged AS (
    SELECT study_id, moment, t_n, c_n,
           coalesce(max_by(shown, survival_time) FILTER (treatment = 1 AND survival_time <= moment), [1, 1, 1]) AS t,
           coalesce(max_by(shown, survival_time) FILTER (treatment = 0 AND survival_time <= moment), [1, 1, 1]) AS c
    FROM moments JOIN curves USING (study_id) LEFT JOIN at_risk USING (study_id, moment)
    GROUP BY ALL
)
SELECT study_id, moment AS survival_time,
       t[1] AS target_survival, t[2] AS target_survival_lb, t[3] AS target_survival_ub,
       c[1] AS comparator_survival, c[2] AS comparator_survival_lb, c[3] AS comparator_survival_ub,
       if(t_n BETWEEN 1 AND 4, -5, t_n) AS target_at_risk, if(c_n BETWEEN 1 AND 4, -5, c_n) AS comparator_at_risk
FROM merged
QUALIFY row_number() OVER (PARTITION BY study_id, t, c, t_n, c_n ORDER BY moment) = 1
