WITH sized AS (
    SELECT row_id, sum(treatment) OVER stratum AS targets, sum(1 - treatment) OVER stratum AS comparators
    FROM propensity_strata
    WINDOW stratum AS (PARTITION BY study_id, stratum_id)
)
SELECT p.*, if(treatment = 1, 1, targets / comparators) AS weight
FROM scored_population p JOIN sized USING (row_id)
WHERE targets > 0 AND comparators > 0
