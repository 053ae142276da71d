, s AS (SELECT athlete_id, category, exercise_title, count(*) AS sets, avg(weight_lbs) AS avg_weight,
        max(weight_lbs) AS max_weight, avg(reps) AS avg_reps, max(reps) AS max_reps, sum(volume) AS total_volume
        FROM ps GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, category ORDER BY total_volume DESC, exercise_title) AS rank FROM s)
SELECT athlete_id, category, CAST(rank AS INTEGER) AS rank, exercise_title, sets, avg_weight, max_weight,
    avg_reps, max_reps, total_volume
FROM r WHERE rank <= 10
