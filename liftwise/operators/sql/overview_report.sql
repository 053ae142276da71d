, t AS (SELECT athlete_id, count(DISTINCT exercise_title) AS total_exercises, count(*) AS total_sets, sum(volume) AS total_volume FROM ps GROUP BY 1),
v AS (SELECT athlete_id, exercise_title, sum(volume) AS volume FROM ps GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY volume DESC, exercise_title) AS rk FROM v),
x AS (SELECT athlete_id, list({'rank': CAST(rk AS INTEGER), 'exercise': exercise_title, 'volume': volume} ORDER BY rk) AS top_exercises
      FROM r WHERE rk <= 15 GROUP BY 1)
SELECT t.*, x.top_exercises FROM t LEFT JOIN x USING (athlete_id)
