SELECT athlete_id, exercise_title,
    CASE WHEN bool_or(period = 'Q1') AND bool_or(period = 'Later') THEN 'common' WHEN bool_or(period = 'Q1') THEN 'dropped' ELSE 'new' END AS status
FROM ps WHERE year = 2025 GROUP BY 1, 2
