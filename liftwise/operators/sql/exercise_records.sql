SELECT athlete_id, exercise_title, max(weight_lbs) AS max_weight, max(reps) AS max_reps FROM ps GROUP BY 1, 2
