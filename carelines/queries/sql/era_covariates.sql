-- An era opens wherever no record, lengthened by the gap, is still running.
WITH spans AS (
    SELECT person_id, 200 AS analyses, condition_concept_id AS concept_id, condition_start_date AS first_day,
           greatest(first_day, coalesce(condition_end_date, first_day + 1)) AS last_day
    FROM condition_occurrence
    UNION
    SELECT person_id, 400, drug_concept_id, drug_exposure_start_date AS first_day,
           greatest(first_day, coalesce(drug_exposure_end_date, first_day + days_supply, first_day + 1))
    FROM drug_exposure
), grouped AS (
    SELECT DISTINCT class_id, subject_id, line_start, analyses, ancestor_concept_id AS code, first_day, last_day
    FROM treatment_ends
    JOIN spans ON person_id = subject_id AND first_day <= line_start
    JOIN concept_ancestor ON descendant_concept_id = concept_id AND ancestor_concept_id != 0
    WHERE line = 1
), edges AS (
    SELECT *, sum(step) OVER (PARTITION BY class_id, subject_id, analyses, code
                              ORDER BY edge, step DESC, first_day, last_day) AS running
    FROM (SELECT *, unnest([first_day, last_day + 30]) AS edge, unnest([1, -1]) AS step FROM grouped)
), numbered AS (
    SELECT *, count(*) FILTER (running = 1) OVER (PARTITION BY class_id, subject_id, analyses, code ORDER BY edge) AS n
    FROM edges WHERE step = 1
), eras AS (
    SELECT class_id, subject_id, line_start, analyses, code, n, min(first_day) AS opens, max(last_day) AS closes
    FROM numbered GROUP BY ALL
)
SELECT class_id, subject_id, 1000 * code + analysis_id AS covariate_id, analysis_id, min(opens) AS era_start,
       sum(least(closes, line_start) - greatest(opens, line_start - back) + 1)::INT AS covered_days
FROM eras JOIN (VALUES (210, 365), (212, 30), (410, 365), (412, 30), (413, 0)) windows (analysis_id, back)
    ON analysis_id // 100 * 100 = analyses AND closes >= line_start - back
GROUP BY ALL
