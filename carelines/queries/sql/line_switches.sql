SELECT a.line, a.class_id, subject_id, a.treatment_end, (b.line_start - a.treatment_end)::DOUBLE AS gap
FROM treatment_ends a JOIN treatment_ends b USING (subject_id)
WHERE a.variant != 1 AND b.line = a.line + 1 AND b.class_id != a.class_id
