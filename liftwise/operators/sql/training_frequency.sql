, p AS (SELECT athlete_id, period, count(DISTINCT title) AS workouts, (max(date) - min(date)) / 7.0 AS weeks
        FROM ps WHERE year = 2025 GROUP BY 1, 2)
SELECT athlete_id, period, workouts, weeks, CASE WHEN weeks > 0 THEN workouts / weeks ELSE 0.0 END AS per_week FROM p
