-- Episodes of 365 and of 180 days: each runs from a start that no claim reaches over to the next such end.
WITH spans AS (
    SELECT DISTINCT c.cohort_id, person_id AS subject_id, episode_days, condition_start_date AS first_day,
           least(first_day + episode_days, observation_period_end_date) AS last_day
    FROM (SELECT *, unnest([365, 180]) AS episode_days FROM condition_occurrence)
    JOIN observation_period USING (person_id)
    JOIN criteria_concepts c ON c.concept_id = condition_concept_id AND c.kind = 'outcome'
    WHERE condition_start_date BETWEEN observation_period_start_date AND observation_period_end_date
), judged AS (
    SELECT cohort_id, subject_id, episode_days, s.first_day, s.last_day,
           NOT bool_or(o.first_day < s.first_day AND o.last_day >= s.first_day) AS opens,
           NOT bool_or(o.first_day <= s.last_day AND o.last_day > s.last_day) AS closes
    FROM spans s JOIN spans o USING (cohort_id, subject_id, episode_days)
    GROUP BY ALL
)
SELECT cohort_id, subject_id, episode_days, s.first_day AS cohort_start_date, min(e.last_day) AS cohort_end_date
FROM judged s JOIN judged e USING (cohort_id, subject_id, episode_days)
WHERE s.opens AND e.closes AND e.last_day >= s.first_day
GROUP BY ALL
