, w AS (SELECT * FROM ps WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0),
t AS (SELECT w.*, f.lift FROM w JOIN (VALUES ('Bench Press'), ('Deadlift'), ('Squat'), ('Overhead Press'), ('Pull Up'), ('Hip Thrust'), ('Romanian Deadlift')) f(lift)
      ON contains(lower(w.exercise_title), lower(f.lift)))
SELECT athlete_id, lift, month, max(weight_lbs) AS max_weight, max(estimated_1rm) AS max_1rm FROM t GROUP BY 1, 2, 3
