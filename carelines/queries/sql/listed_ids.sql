WITH lists AS (
    SELECT target_id, comparator_id, unnest(['outcome', 'excluded', 'included']) AS purpose,
           unnest([outcome_ids, excluded_concept_ids, included_concept_ids]) AS ids
    FROM comparison
)
SELECT DISTINCT target_id, comparator_id, purpose, try_cast(piece AS BIGINT) AS id
FROM (SELECT *, trim(unnest(string_split(ids, ';')), ' ') AS piece FROM lists)
WHERE regexp_full_match(piece, '[0-9]{1,18}')
