, y AS (SELECT athlete_id, 'year' AS scope, category, volume FROM ps WHERE year = 2025
        UNION ALL SELECT athlete_id, period, category, volume FROM ps WHERE year = 2025),
v AS (SELECT athlete_id, scope,
        sum(CASE WHEN category IN ('Chest', 'Shoulders') THEN volume ELSE 0 END) AS push,
        sum(CASE WHEN category = 'Back' THEN volume ELSE 0 END) AS pull,
        sum(CASE WHEN category IN ('Chest', 'Back', 'Shoulders', 'Arms') THEN volume ELSE 0 END) AS upper,
        sum(CASE WHEN category = 'Legs' THEN volume ELSE 0 END) AS lower
      FROM y GROUP BY 1, 2),
r AS (SELECT athlete_id, scope, 'push_pull' AS axis, CASE WHEN pull > 0 THEN push / pull ELSE 0.0 END AS ratio FROM v
      UNION ALL SELECT athlete_id, scope, 'upper_lower', CASE WHEN lower > 0 THEN upper / lower ELSE 0.0 END FROM v)
SELECT athlete_id, scope, axis, ratio,
    CASE WHEN axis = 'push_pull' THEN CASE WHEN ratio > 1.5 THEN 'needs_pull' WHEN ratio < 0.7 THEN 'needs_push' ELSE 'balanced' END
         ELSE CASE WHEN ratio > 2.5 THEN 'needs_lower' WHEN ratio < 1.5 THEN 'needs_upper' ELSE 'balanced' END END AS verdict
FROM r
