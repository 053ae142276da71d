SELECT athlete_id, exercise_title, max(weight_lbs) AS max_weight, max(estimated_1rm) AS max_1rm, sum(volume) AS total_volume,
    count(set_index) AS total_sets
FROM ps WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0 GROUP BY 1, 2
