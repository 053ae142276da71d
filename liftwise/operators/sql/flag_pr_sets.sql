, p AS (SELECT athlete_id, exercise_title, max(weight_lbs) FILTER (WHERE set_type = 'normal') AS pr_weight FROM ps GROUP BY 1, 2)
SELECT ps.athlete_id, ps.file_id, ps.line_no, ps.exercise_title, ps.set_type, ps.weight_lbs, p.pr_weight,
    coalesce(ps.set_type = 'normal' AND p.pr_weight > 0 AND ps.weight_lbs = p.pr_weight, false) AS is_pr
FROM ps JOIN p USING (athlete_id, exercise_title)
