, w AS (SELECT * FROM ps WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0),
g AS (SELECT athlete_id, exercise_title,
        coalesce(max(estimated_1rm) FILTER (WHERE period = 'Q1'), 0.0) AS q1, coalesce(max(estimated_1rm) FILTER (WHERE period = 'Later'), 0.0) AS la
      FROM w GROUP BY 1, 2),
pc AS (SELECT athlete_id, exercise_title, (la - q1) / q1 * 100 AS gain_pct FROM g WHERE q1 > 0 AND la > 0),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY gain_pct DESC, exercise_title) AS rk FROM pc) WHERE rk = 1),
y AS (SELECT * FROM ps WHERE year = 2025),
cv AS (SELECT athlete_id, category, sum(volume) AS v FROM y GROUP BY 1, 2),
tot AS (SELECT athlete_id, sum(volume) AS total_volume, coalesce(sum(volume) FILTER (WHERE period = 'Q1'), 0.0) AS q1v,
        coalesce(sum(volume) FILTER (WHERE period = 'Later'), 0.0) AS lv FROM y GROUP BY 1),
tc AS (SELECT * FROM (SELECT cv.*, row_number() OVER (PARTITION BY athlete_id ORDER BY v DESC, category) AS rk FROM cv) WHERE rk = 1),
h AS (SELECT tot.athlete_id, best.exercise_title AS best_exercise, best.gain_pct AS best_gain_pct, tc.category AS top_category,
        CASE WHEN tot.total_volume = 0 THEN NULL ELSE tc.v / tot.total_volume * 100 END AS top_share, tot.total_volume,
        CASE WHEN q1v > 0 THEN (lv - q1v) / q1v * 100 ELSE 0.0 END AS volume_change_pct
      FROM tot LEFT JOIN tc USING (athlete_id) LEFT JOIN best USING (athlete_id))
SELECT *, CASE WHEN volume_change_pct > 0 THEN 'increasing' ELSE 'decreasing' END AS trend FROM h
