SELECT DISTINCT *,
       CASE WHEN NOT coalesce(NOT isnan(ci95_lb) AND NOT isnan(ci95_ub), false) THEN NULL
            WHEN ci95_ub < 1 THEN 'lower' WHEN ci95_lb > 1 THEN 'higher' ELSE 'similar' END AS direction
FROM site_estimate
WHERE subgroup IS NULL
