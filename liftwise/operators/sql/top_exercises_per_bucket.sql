, b AS (
    SELECT athlete_id, 'month' AS grain, month AS bucket, exercise_title, volume, 5 AS n FROM ps
    UNION ALL SELECT athlete_id, 'quarter', quarter, exercise_title, volume, 5 FROM ps WHERE year = 2025
    UNION ALL SELECT athlete_id, 'period', period, exercise_title, volume, 10 FROM ps WHERE year = 2025),
v AS (SELECT athlete_id, grain, bucket, exercise_title, sum(volume) AS volume, max(n) AS n FROM b GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, grain, bucket ORDER BY volume DESC, exercise_title) AS rank FROM v)
SELECT athlete_id, grain, bucket, CAST(rank AS INTEGER) AS rank, exercise_title, volume FROM r WHERE rank <= n
