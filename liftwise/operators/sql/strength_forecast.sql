, l AS (SELECT * FROM ps WHERE exercise_title IN ('Bench Press (Barbell)', 'Squat (Barbell)', 'Deadlift (Barbell)', 'Overhead Press (Barbell)')),
h AS (SELECT athlete_id, exercise_title, bool_or(set_type = 'normal') AS has_normal FROM l GROUP BY 1, 2),
u AS (SELECT l.* FROM l JOIN h USING (athlete_id, exercise_title) WHERE coalesce(l.set_type = 'normal', false) OR NOT coalesce(h.has_normal, false)),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, exercise_title ORDER BY start_time DESC, row_ord DESC) AS rk FROM u),
g AS (SELECT athlete_id, exercise_title AS lift,
        coalesce(max(estimated_1rm) FILTER (WHERE date BETWEEN DATE '2024-12-01' AND DATE '2025-02-01'),
                 max(estimated_1rm) FILTER (WHERE date >= DATE '2025-01-01'), max(estimated_1rm)) * 1.2 AS goal_1rm
      FROM r GROUP BY 1, 2),
m AS (SELECT athlete_id, exercise_title AS lift, year(date) * 12 + month(date) AS x, max(estimated_1rm) AS y FROM u GROUP BY 1, 2, 3),
f AS (SELECT athlete_id, lift, count(*) AS months_used, regr_slope(y, x) AS slope_per_month, regr_intercept(y, x) AS b
      FROM m GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT f.athlete_id, f.lift, f.months_used, f.slope_per_month, f.b + f.slope_per_month * (2025 * 12 + 12) AS forecast_1rm, g.goal_1rm,
    f.b + f.slope_per_month * (2025 * 12 + 12) >= g.goal_1rm AS reaches_goal
FROM f LEFT JOIN g USING (athlete_id, lift)
