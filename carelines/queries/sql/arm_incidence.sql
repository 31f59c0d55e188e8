SELECT target_id, comparator_id, outcome_id, analysis_id, treatment,
       count(*) AS subjects, sum(survival_time)::BIGINT AS "days", count(*) FILTER (outcome_count > 0) AS outcomes,
       365250 * count(*) FILTER (outcome_count > 0) / sum(survival_time) AS rate
FROM study_population
GROUP BY ALL
