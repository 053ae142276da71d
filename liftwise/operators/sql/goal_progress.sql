, l AS (SELECT * FROM ps WHERE exercise_title IN ('Bench Press (Barbell)', 'Squat (Barbell)', 'Deadlift (Barbell)', 'Overhead Press (Barbell)')),
h AS (SELECT athlete_id, exercise_title, bool_or(set_type = 'normal') AS has_normal FROM l GROUP BY 1, 2),
u AS (SELECT l.* FROM l JOIN h USING (athlete_id, exercise_title) WHERE coalesce(l.set_type = 'normal', false) OR NOT coalesce(h.has_normal, false)),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, exercise_title ORDER BY start_time DESC, row_ord DESC) AS rk FROM u),
g AS (SELECT athlete_id, exercise_title AS lift,
        coalesce(max(estimated_1rm) FILTER (WHERE date BETWEEN DATE '2024-12-01' AND DATE '2025-02-01'),
                 max(estimated_1rm) FILTER (WHERE date >= DATE '2025-01-01'), max(estimated_1rm)) AS baseline_1rm,
        max(estimated_1rm) FILTER (WHERE rk <= 20) AS current_1rm
      FROM r GROUP BY 1, 2),
p AS (SELECT *, baseline_1rm * 1.2 AS goal_1rm,
        CASE WHEN baseline_1rm * 1.2 <= baseline_1rm THEN 100.0
             ELSE least(greatest((current_1rm - baseline_1rm) / (baseline_1rm * 1.2 - baseline_1rm) * 100, 0.0), 100.0) END AS pp
      FROM g),
k AS (SELECT DISTINCT athlete_id, x.lift FROM ps, (VALUES ('Bench Press (Barbell)'), ('Squat (Barbell)'), ('Deadlift (Barbell)'), ('Overhead Press (Barbell)')) x(lift))
SELECT k.athlete_id, k.lift, coalesce(baseline_1rm, 0.0) AS baseline_1rm, coalesce(current_1rm, 0.0) AS current_1rm,
    coalesce(goal_1rm, 0.0) AS goal_1rm, coalesce(pp, 0.0) AS progress_percentage,
    coalesce(greatest(0.0, goal_1rm - current_1rm), 0.0) AS remaining_lbs,
    CASE WHEN pp IS NULL THEN 'no_data' WHEN pp >= 100 THEN 'achieved' WHEN pp >= 75 THEN 'almost_there'
         WHEN pp >= 50 THEN 'good_progress' WHEN pp >= 25 THEN 'getting_started' ELSE 'building_foundation' END AS status,
    27 AS days_remaining, 336 / 365.0 * 100 AS year_progress
FROM k LEFT JOIN p USING (athlete_id, lift)
