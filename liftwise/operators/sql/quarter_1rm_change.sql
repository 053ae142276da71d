, w AS (SELECT * FROM ps WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0),
t AS (SELECT w.*, f.lift FROM w JOIN (VALUES ('Bench Press'), ('Squat'), ('Deadlift')) f(lift) ON contains(lower(w.exercise_title), lower(f.lift))),
q AS (SELECT athlete_id, lift, quarter, max(estimated_1rm) AS max_1rm FROM t GROUP BY 1, 2, 3),
l AS (SELECT *, lag(max_1rm) OVER (PARTITION BY athlete_id, lift ORDER BY quarter) AS prev FROM q)
SELECT athlete_id, lift, quarter, max_1rm, max_1rm - prev AS change,
    CASE WHEN prev IS NULL THEN NULL WHEN prev > 0 THEN (max_1rm - prev) / prev * 100 ELSE 0.0 END AS change_pct
FROM l
