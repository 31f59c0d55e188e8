SELECT target_id, comparator_id, outcome_id, analysis_id, count(*) AS results, count(direction) AS estimates,
       count(*) FILTER (direction = 'lower') AS lower_risk, count(*) FILTER (direction = 'higher') AS higher_risk,
       count(*) FILTER (direction = 'similar') AS similar_risk, avg((direction = 'similar')::INT) AS share_similar
FROM main_effects
GROUP BY ALL
