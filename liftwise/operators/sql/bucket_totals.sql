, b AS (
    SELECT athlete_id, 'month' AS grain, month AS bucket, * EXCLUDE (athlete_id) FROM ps
    UNION ALL SELECT athlete_id, 'year', CAST(year AS VARCHAR), * EXCLUDE (athlete_id) FROM ps
    UNION ALL SELECT athlete_id, 'quarter', quarter, * EXCLUDE (athlete_id) FROM ps WHERE year = 2025
    UNION ALL SELECT athlete_id, 'period', period, * EXCLUDE (athlete_id) FROM ps WHERE year = 2025)
SELECT athlete_id, grain, bucket, sum(volume) AS volume, count(DISTINCT title) AS workouts,
    count(set_index) AS sets, count(DISTINCT exercise_title) AS exercises,
    sum(volume) / count(DISTINCT title) AS avg_volume_per_workout
FROM b GROUP BY 1, 2, 3
