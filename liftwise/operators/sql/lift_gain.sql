, w AS (SELECT * FROM ps WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0),
t AS (SELECT w.*, f.lift FROM w JOIN (VALUES ('Bench Press'), ('Deadlift'), ('Squat'), ('Overhead Press'), ('Pull Up'), ('Hip Thrust'), ('Romanian Deadlift')) f(lift)
      ON contains(lower(w.exercise_title), lower(f.lift)))
, m AS (SELECT athlete_id, lift, month, max(weight_lbs) AS max_weight, max(estimated_1rm) AS max_1rm FROM t GROUP BY 1, 2, 3),
g AS (SELECT athlete_id, lift, min(month) AS first_month, max(month) AS last_month, arg_min(max_1rm, month) AS first_1rm,
        arg_max(max_1rm, month) AS last_1rm FROM m GROUP BY 1, 2)
SELECT *, last_1rm - first_1rm AS gain, CASE WHEN first_1rm > 0 THEN (last_1rm - first_1rm) / first_1rm * 100 ELSE 0.0 END AS gain_pct FROM g
