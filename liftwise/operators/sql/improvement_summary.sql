, w AS (SELECT * FROM ps WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0),
g AS (SELECT athlete_id, exercise_title,
        coalesce(max(weight_lbs) FILTER (WHERE period = 'Q1'), 0.0) AS q1_max_weight,
        coalesce(max(estimated_1rm) FILTER (WHERE period = 'Q1'), 0.0) AS q1_max_1rm,
        coalesce(max(weight_lbs) FILTER (WHERE period = 'Later'), 0.0) AS later_max_weight,
        coalesce(max(estimated_1rm) FILTER (WHERE period = 'Later'), 0.0) AS later_max_1rm
      FROM w GROUP BY 1, 2),
pc AS (SELECT *, later_max_weight - q1_max_weight AS weight_gain, later_max_1rm - q1_max_1rm AS gain,
        (later_max_1rm - q1_max_1rm) / q1_max_1rm * 100 AS gain_pct FROM g WHERE q1_max_1rm > 0 AND later_max_1rm > 0)
SELECT athlete_id, count(*) FILTER (WHERE gain > 0) AS improved, count(*) FILTER (WHERE gain <= 0) AS stagnant,
    count(*) FILTER (WHERE gain > 0) / count(*) * 100 AS improved_pct, avg(gain_pct) AS avg_gain_pct
FROM pc GROUP BY 1
