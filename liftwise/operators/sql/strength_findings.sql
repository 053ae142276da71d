, y AS (SELECT * FROM ps WHERE year = 2025),
a AS (SELECT DISTINCT athlete_id FROM y),
w AS (SELECT athlete_id, exercise_title,
        coalesce(max(estimated_1rm) FILTER (WHERE period = 'Q1'), 0.0) AS q1, coalesce(max(estimated_1rm) FILTER (WHERE period = 'Later'), 0.0) AS la
      FROM y WHERE set_type = 'normal' AND weight_lbs > 0 GROUP BY 1, 2),
g AS (SELECT athlete_id, avg((la - q1) / q1 * 100) AS avg_gain_pct FROM w WHERE q1 > 0 AND la > 0 GROUP BY 1),
v AS (SELECT athlete_id, coalesce(sum(volume) FILTER (WHERE period = 'Q1'), 0.0) AS q1v, coalesce(sum(volume) FILTER (WHERE period = 'Later'), 0.0) AS lv,
        sum(CASE WHEN category IN ('Chest', 'Shoulders') THEN volume ELSE 0 END) AS push, sum(CASE WHEN category = 'Back' THEN volume ELSE 0 END) AS pull
      FROM y GROUP BY 1),
f AS (SELECT athlete_id, CASE WHEN (max(date) - min(date)) > 0 THEN count(DISTINCT title) / ((max(date) - min(date)) / 7.0) ELSE 0.0 END AS per_week
      FROM y WHERE period = 'Later' GROUP BY 1),
b AS (SELECT a.athlete_id, g.avg_gain_pct, CASE WHEN v.q1v > 0 THEN (v.lv - v.q1v) / v.q1v * 100 ELSE 0.0 END AS vc,
        CASE WHEN v.pull > 0 THEN v.push / v.pull ELSE 0.0 END AS pp, f.per_week
      FROM a LEFT JOIN g USING (athlete_id) LEFT JOIN v USING (athlete_id) LEFT JOIN f USING (athlete_id)),
fired AS (
    SELECT athlete_id, 'strong_progression' AS code, avg_gain_pct AS value FROM b WHERE avg_gain_pct > 10
    UNION ALL SELECT athlete_id, 'volume_growth', vc FROM b WHERE vc > 10
    UNION ALL SELECT athlete_id, 'balanced_push_pull', pp FROM b WHERE pp BETWEEN 0.8 AND 1.3
    UNION ALL SELECT athlete_id, 'consistent_frequency', per_week FROM b WHERE per_week >= 3)
SELECT * FROM fired
UNION ALL SELECT athlete_id, 'steady_training', NULL FROM a WHERE athlete_id NOT IN (SELECT athlete_id FROM fired)
