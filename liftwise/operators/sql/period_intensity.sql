SELECT athlete_id, period, count(*) AS sets, avg(weight_lbs) AS avg_weight, avg(reps) AS avg_reps
FROM ps WHERE year = 2025 AND set_type = 'normal' GROUP BY 1, 2
