WITH scored AS (
    SELECT *, avg(treatment) OVER (PARTITION BY study_id) AS treated
    FROM scored_population WHERE propensity_score > 0 AND propensity_score < 1
    QUALIFY treated > 0 AND treated < 1
)
SELECT study_id, row_id, treatment,
       1 / (1 + (treated / (1 - treated)) / (propensity_score / (1 - propensity_score))) AS preference_score
FROM scored
WHERE preference_score BETWEEN 0.3 AND 0.7
