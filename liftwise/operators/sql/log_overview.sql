, o AS (SELECT athlete_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT title) AS workouts,
        sum(volume) AS volume, count(DISTINCT exercise_title) AS exercises, count(DISTINCT category) AS categories
        FROM ps WHERE year = 2025 GROUP BY 1)
SELECT athlete_id, first_date, last_date, CAST(last_date - first_date AS INTEGER) AS days,
    (last_date - first_date) / 30.0 AS months, workouts,
    CASE WHEN last_date = first_date THEN NULL ELSE workouts / ((last_date - first_date) / 7.0) END AS per_week,
    volume, exercises, categories
FROM o
