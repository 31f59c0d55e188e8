SELECT cohort_id, kind, subject_id, ordinal, entry_date AS first_day, least(period_end, era_end) AS last_day, period_end
FROM inclusion_masks
JOIN drug_eras USING (cohort_id, subject_id)
JOIN cohort_definition USING (cohort_id)
WHERE qualified AND entry_date BETWEEN era_start AND era_end
