WITH counted AS (
    SELECT *, [target_subjects, comparator_subjects, target_outcomes, comparator_outcomes] AS sent,
           [if(x < 5 AND x != 0, 5, x) FOR x IN sent] AS used
    FROM main_effects
)
SELECT database_id, target_id, comparator_id, outcome_id, analysis_id, sent != used AS has_hidden,
       target_days / 365.25::DOUBLE AS target_years, comparator_days / 365.25::DOUBLE AS comparator_years,
       1000 * used[3] / nullif(target_years, 0) AS target_rate,
       1000 * used[4] / nullif(comparator_years, 0) AS comparator_rate,
       CASE WHEN used[1] > 0 AND used[2] > 0 AND used[3] + used[4] > 0
            THEN exp(2.8015852 * (used[1] + used[2]) / sqrt((used[3] + used[4])::DOUBLE * used[1] * used[2]))
       END AS mdrr
FROM counted
