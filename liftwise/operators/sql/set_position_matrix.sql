, e AS (SELECT DISTINCT athlete_id, exercise_title FROM ps),
p AS (SELECT DISTINCT athlete_id, set_index FROM ps WHERE set_index IS NOT NULL),
c AS (SELECT athlete_id, exercise_title, set_index, avg(weight_lbs) AS w FROM ps WHERE set_index IS NOT NULL GROUP BY 1, 2, 3)
SELECT e.athlete_id, e.exercise_title, p.set_index, coalesce(c.w, 0.0) AS avg_weight
FROM e JOIN p USING (athlete_id) LEFT JOIN c ON c.athlete_id = e.athlete_id AND c.exercise_title = e.exercise_title AND c.set_index = p.set_index
