, v AS (SELECT athlete_id, exercise_title, sum(volume) AS volume FROM ps GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY volume DESC, exercise_title) AS rank FROM v)
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, exercise_title, volume FROM r WHERE rank <= 10
