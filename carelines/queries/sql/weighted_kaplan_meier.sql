WITH times AS (
    SELECT study_id, treatment, t.survival_time,
           1 - coalesce(fsum(weight) FILTER (r.survival_time > t.survival_time OR outcome_count = 0), 0) / fsum(weight)
               AS h,
           fsum(weight) ^ 2 / fsum(weight ^ 2) AS m
    FROM (SELECT DISTINCT study_id, treatment, survival_time FROM weighted_rows) t
    JOIN weighted_rows r USING (study_id, treatment)
    WHERE r.survival_time >= t.survival_time
    GROUP BY ALL
), curves AS (
    SELECT *, product(1 - h) OVER so_far AS s, sum(h / nullif(m * (1 - h), 0)) OVER so_far AS v
    FROM times
    WINDOW so_far AS (PARTITION BY study_id, treatment ORDER BY survival_time)
)
SELECT study_id, treatment, survival_time, s AS survival,
       CASE WHEN s > 0.9999 THEN s WHEN s > 0 THEN s ^ exp(-1.959964 * sqrt(v) / ln(s)) END AS survival_lb,
       CASE WHEN s > 1 - 1e-12 THEN 1 WHEN s > 0 THEN s ^ exp(1.959964 * sqrt(v) / ln(s)) END AS survival_ub
FROM curves
