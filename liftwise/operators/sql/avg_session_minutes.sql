, s AS (SELECT athlete_id, title, date, period, arg_min(workout_duration, row_ord) AS len
        FROM ps WHERE year = 2025 GROUP BY 1, 2, 3, 4)
SELECT athlete_id, period, count(*) AS sessions, avg(len) AS minutes FROM s GROUP BY 1, 2
