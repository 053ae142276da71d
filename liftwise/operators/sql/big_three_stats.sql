, t AS (
    SELECT *, 'bench_press' AS lift FROM ps WHERE lower(exercise_title) LIKE '%bench press%' AND lower(exercise_title) NOT LIKE '%incline%' AND lower(exercise_title) NOT LIKE '%decline%' AND lower(exercise_title) NOT LIKE '%close%'
    UNION ALL SELECT *, 'squat' FROM ps WHERE lower(exercise_title) LIKE '%squat%' AND lower(exercise_title) NOT LIKE '%bulgarian%' AND lower(exercise_title) NOT LIKE '%split%'
    UNION ALL SELECT *, 'deadlift' FROM ps WHERE lower(exercise_title) LIKE '%deadlift%' AND lower(exercise_title) NOT LIKE '%romanian%' AND lower(exercise_title) NOT LIKE '%sumo%'),
s AS (SELECT athlete_id, lift, count(*) AS sets, avg(weight_lbs) AS avg_weight, max(weight_lbs) AS max_weight,
        avg(reps) AS avg_reps, max(reps) AS max_reps, sum(volume) AS total_volume FROM t GROUP BY 1, 2),
k AS (SELECT DISTINCT athlete_id, l.lift FROM ps, (VALUES ('bench_press'), ('squat'), ('deadlift')) l(lift))
SELECT k.athlete_id, k.lift, coalesce(s.sets, 0) AS sets, coalesce(s.avg_weight, 0.0) AS avg_weight,
    coalesce(s.max_weight, 0.0) AS max_weight, coalesce(s.avg_reps, 0.0) AS avg_reps, coalesce(s.max_reps, 0) AS max_reps,
    coalesce(s.total_volume, 0.0) AS total_volume
FROM k LEFT JOIN s USING (athlete_id, lift)
