WITH sites AS (
    SELECT site_no, descendant_concept_id AS concept_id
    FROM concept_set i JOIN concept_ancestor ON ancestor_concept_id = i.concept_id
    WHERE include_descendants AND NOT is_excluded
    UNION
    SELECT site_no, concept_id FROM concept_set WHERE NOT include_descendants AND NOT is_excluded
)
SELECT class_id, subject_id, first_id + 1000::BIGINT * site_no AS covariate_id,
       count(DISTINCT concept_id) AS covariate_value
FROM starter_events
JOIN sites USING (concept_id)
JOIN (VALUES (100000800, 365), (100000801, 30)) AS w(first_id, reach) ON days_before BETWEEN 1 AND reach
WHERE source = 'conditions' AND site_no IS NOT NULL
GROUP BY ALL
