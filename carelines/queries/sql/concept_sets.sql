WITH covered AS (
    SELECT i.set_name, i.is_excluded, c.concept_id
    FROM concept_set i JOIN concept c USING (concept_id)
    UNION
    SELECT i.set_name, i.is_excluded, c.concept_id
    FROM concept_set i
    JOIN concept_ancestor a ON a.ancestor_concept_id = i.concept_id
    JOIN concept c ON c.concept_id = a.descendant_concept_id
    WHERE i.include_descendants AND c.invalid_reason IS NULL
)
SELECT set_name, concept_id FROM covered WHERE NOT is_excluded
EXCEPT
SELECT set_name, concept_id FROM covered WHERE is_excluded
