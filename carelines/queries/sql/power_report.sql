WITH worded AS (
    SELECT *, [if(x < 5 AND x != 0, '<5', format('{:,}', x))
               FOR x IN [target_subjects, comparator_subjects, target_outcomes, comparator_outcomes]] AS counts
    FROM main_effects JOIN power_table USING (database_id, target_id, comparator_id, outcome_id, analysis_id)
)
SELECT database_id, target_id, comparator_id, outcome_id, analysis_id,
       counts[1] AS target_subjects, counts[2] AS comparator_subjects,
       counts[3] AS target_outcomes, counts[4] AS comparator_outcomes,
       format('{:,}', round(target_years)::BIGINT) AS target_years,
       format('{:,}', round(comparator_years)::BIGINT) AS comparator_years,
       if(counts[3] = '<5', '<', '') || format('{:,.2f}', target_rate) AS target_rate,
       if(counts[4] = '<5', '<', '') || format('{:,.2f}', comparator_rate) AS comparator_rate,
       if(mdrr <= 100, if('<5' IN (counts[3], counts[4]), '>', '') || format('{:.2f}', mdrr), 'NA') AS mdrr
FROM worded
