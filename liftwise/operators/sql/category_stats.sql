SELECT athlete_id, category, count(*) AS sets, avg(weight_lbs) AS avg_weight, max(weight_lbs) AS max_weight,
    avg(reps) AS avg_reps, max(reps) AS max_reps, sum(volume) AS total_volume, avg(volume) AS avg_volume
FROM ps GROUP BY 1, 2
