WITH times AS (
    SELECT study_id, treatment, survival_time, count(*) FILTER (outcome_count > 0) AS d,
           (sum(count(*)) OVER (PARTITION BY study_id, treatment ORDER BY survival_time DESC))::BIGINT AS n
    FROM scored_population
    GROUP BY study_id, treatment, survival_time
), curves AS (
    SELECT *, product(1 - d / n) OVER so_far AS s, sum(d / nullif(n * (n - d), 0)) OVER so_far AS v
    FROM times
    WINDOW so_far AS (PARTITION BY study_id, treatment ORDER BY survival_time)
)
SELECT study_id, treatment, survival_time, n AS at_risk, d AS events, s AS survival,
       if(s > 0, s * exp(-1.96 * sqrt(v)), NULL) AS survival_lb,
       if(s > 0, least(1, s * exp(1.96 * sqrt(v))), NULL) AS survival_ub
FROM curves
