SELECT athlete_id, count(DISTINCT exercise_title) AS total_exercises, count(*) AS total_sets,
    sum(volume) AS total_volume
FROM ps GROUP BY athlete_id
