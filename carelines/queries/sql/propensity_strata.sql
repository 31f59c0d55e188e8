WITH scored AS (SELECT * FROM scored_population WHERE propensity_score > 0 AND propensity_score < 1),
sorted AS (
    SELECT study_id, list(propensity_score ORDER BY propensity_score) AS scores
    FROM scored WHERE treatment = 1 GROUP BY study_id
), cuts AS (
    SELECT study_id, scores[ceil(unnest([1, 2, 3, 4]) * len(scores) / 5)::BIGINT] AS cut FROM sorted
)
SELECT study_id, row_id, treatment, (1 + count(*) FILTER (cut < propensity_score))::INT AS stratum_id
FROM scored JOIN cuts USING (study_id)
GROUP BY ALL
