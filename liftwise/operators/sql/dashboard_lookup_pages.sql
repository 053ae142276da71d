, b AS (SELECT athlete_id, min(date_trunc('month', date)) AS f, max(date_trunc('month', date)) AS l FROM ps GROUP BY 1),
g AS (SELECT athlete_id, strftime(unnest(generate_series(f, l, INTERVAL 1 MONTH)), '%Y-%m') AS month FROM b),
t AS (SELECT athlete_id, month, count(DISTINCT title) AS workouts, count(*) AS sets, sum(volume) AS volume FROM ps GROUP BY 1, 2),
s AS (SELECT athlete_id, title, date, (epoch(max(end_time)) - epoch(min(start_time))) / 60.0 AS minutes FROM ps GROUP BY 1, 2, 3),
m AS (SELECT athlete_id, strftime(date, '%Y-%m') AS month, sum(minutes) AS d FROM s GROUP BY 1, 2),
v AS (SELECT athlete_id, 'month' AS kind, month AS page, exercise_title, sum(volume) AS volume, 5 AS most FROM ps GROUP BY 1, 2, 3, 4
      UNION ALL SELECT athlete_id, 'category', category, exercise_title, sum(volume), 10 FROM ps GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, kind, page ORDER BY volume DESC, exercise_title) AS rk FROM v),
x AS (SELECT athlete_id, kind, page, list({'exercise': exercise_title, 'volume': volume} ORDER BY rk) AS top_exercises FROM r WHERE rk <= most GROUP BY 1, 2, 3),
c AS (SELECT DISTINCT category FROM category_rules UNION SELECT 'Other')
SELECT g.athlete_id, 'month' AS kind, g.month AS page, coalesce(t.workouts, 0) AS workouts, coalesce(t.sets, 0) AS sets, coalesce(t.volume, 0) AS volume,
    coalesce(m.d, 0) AS duration_minutes, coalesce(x.top_exercises, []) AS top_exercises
FROM g LEFT JOIN t USING (athlete_id, month) LEFT JOIN m USING (athlete_id, month)
    LEFT JOIN x ON x.kind = 'month' AND x.athlete_id = g.athlete_id AND x.page = g.month
UNION ALL
SELECT b.athlete_id, 'category', c.category, NULL, NULL, NULL, NULL, coalesce(x.top_exercises, [])
FROM b CROSS JOIN c LEFT JOIN x ON x.kind = 'category' AND x.athlete_id = b.athlete_id AND x.page = c.category
