, y AS (SELECT * FROM ps WHERE year = 2025),
a AS (SELECT DISTINCT athlete_id FROM y),
w AS (SELECT athlete_id, exercise_title,
        coalesce(max(estimated_1rm) FILTER (WHERE period = 'Q1'), 0.0) AS q1, coalesce(max(estimated_1rm) FILTER (WHERE period = 'Later'), 0.0) AS la
      FROM y WHERE set_type = 'normal' AND weight_lbs > 0 GROUP BY 1, 2),
g AS (SELECT athlete_id, count(*) FILTER (WHERE la - q1 > 0) AS improved, count(*) FILTER (WHERE la - q1 <= 0) AS stagnant
      FROM w WHERE q1 > 0 AND la > 0 GROUP BY 1),
v AS (SELECT athlete_id, sum(CASE WHEN category IN ('Chest', 'Shoulders') THEN volume ELSE 0 END) AS push,
        sum(CASE WHEN category = 'Back' THEN volume ELSE 0 END) AS pull,
        sum(CASE WHEN category IN ('Chest', 'Back', 'Shoulders', 'Arms') THEN volume ELSE 0 END) AS upper,
        sum(CASE WHEN category = 'Legs' THEN volume ELSE 0 END) AS lower, sum(volume) AS tot FROM y GROUP BY 1),
c AS (SELECT athlete_id, category, sum(volume) AS cv FROM y GROUP BY 1, 2),
u AS (SELECT c.athlete_id, c.category, CASE WHEN v.tot = 0 THEN NULL ELSE c.cv / v.tot * 100 END AS pct FROM c JOIN v USING (athlete_id)
      WHERE c.category IN ('Chest', 'Back', 'Legs', 'Shoulders')),
fired AS (
    SELECT athlete_id, 'needs_pull' AS code, CAST(NULL AS VARCHAR) AS subject, CASE WHEN pull > 0 THEN push / pull ELSE 0.0 END AS value
        FROM v WHERE CASE WHEN pull > 0 THEN push / pull ELSE 0.0 END > 1.5
    UNION ALL SELECT athlete_id, 'needs_lower', NULL, CASE WHEN lower > 0 THEN upper / lower ELSE 0.0 END
        FROM v WHERE CASE WHEN lower > 0 THEN upper / lower ELSE 0.0 END > 2.5
    UNION ALL SELECT athlete_id, 'address_stagnation', NULL, CAST(stagnant AS DOUBLE) FROM g WHERE stagnant > 0.3 * improved
    UNION ALL SELECT athlete_id, 'undertrained', category, pct FROM u WHERE pct < 15)
SELECT * FROM fired
UNION ALL SELECT athlete_id, 'keep_course', NULL, NULL FROM a WHERE athlete_id NOT IN (SELECT athlete_id FROM fired)
