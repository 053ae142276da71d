, t AS (
    SELECT *, 'bench_press' AS lift FROM ps WHERE lower(exercise_title) LIKE '%bench press%' AND lower(exercise_title) NOT LIKE '%incline%' AND lower(exercise_title) NOT LIKE '%decline%' AND lower(exercise_title) NOT LIKE '%close%'
    UNION ALL SELECT *, 'squat' FROM ps WHERE lower(exercise_title) LIKE '%squat%' AND lower(exercise_title) NOT LIKE '%bulgarian%' AND lower(exercise_title) NOT LIKE '%split%'
    UNION ALL SELECT *, 'deadlift' FROM ps WHERE lower(exercise_title) LIKE '%deadlift%' AND lower(exercise_title) NOT LIKE '%romanian%' AND lower(exercise_title) NOT LIKE '%sumo%')
, p AS (SELECT athlete_id, lift, date, max(weight_lbs) AS max_weight FROM t GROUP BY 1, 2, 3)
SELECT athlete_id, lift, arg_min(date, date) FILTER (WHERE max_weight = mx) AS date, max(mx) AS max_weight
FROM (SELECT *, max(max_weight) OVER (PARTITION BY athlete_id, lift) AS mx FROM p) GROUP BY 1, 2
