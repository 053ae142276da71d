, c AS (SELECT athlete_id, exercise_title, count(*) AS n FROM ps GROUP BY 1, 2),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY n DESC, exercise_title) AS rk FROM c) WHERE rk <= 5)
SELECT athlete_id, exercise_title, date, max(weight_lbs) AS max_weight, avg(reps) AS avg_reps, sum(volume) AS volume
FROM ps SEMI JOIN t USING (athlete_id, exercise_title) GROUP BY 1, 2, 3
