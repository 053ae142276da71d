, w AS (SELECT * FROM ps WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0),
t AS (SELECT w.*, f.lift FROM w JOIN (VALUES ('Bench Press'), ('Squat'), ('Deadlift')) f(lift) ON contains(lower(w.exercise_title), lower(f.lift))),
q AS (SELECT athlete_id, lift, quarter, max(estimated_1rm) AS max_1rm FROM t GROUP BY 1, 2, 3),
l AS (SELECT *, lag(max_1rm) OVER (PARTITION BY athlete_id, lift ORDER BY quarter) AS prev FROM q)
, both_q AS (SELECT athlete_id FROM ps WHERE year = 2025 AND quarter IN ('Q3', 'Q4') GROUP BY 1 HAVING count(DISTINCT quarter) = 2),
v AS (SELECT athlete_id, lift, max(CASE WHEN quarter = 'Q3' AND max_1rm <> 0 THEN max_1rm END) AS prev,
        max(CASE WHEN quarter = 'Q4' AND max_1rm <> 0 THEN max_1rm END) AS cur
      FROM q WHERE quarter IN ('Q3', 'Q4') AND athlete_id IN (SELECT athlete_id FROM both_q) GROUP BY 1, 2)
SELECT athlete_id, lift, prev, cur, cur - prev AS change, (cur - prev) / prev * 100 AS change_pct,
    CASE WHEN prev IS NOT NULL AND cur IS NOT NULL THEN CASE WHEN cur - prev < 0 THEN 'regression' WHEN cur = prev THEN 'no_change' ELSE 'gain' END
         WHEN prev IS NOT NULL THEN 'only_earlier' ELSE 'only_later' END AS verdict
FROM v WHERE prev IS NOT NULL OR cur IS NOT NULL
