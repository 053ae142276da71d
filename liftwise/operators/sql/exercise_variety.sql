, t AS (SELECT athlete_id, exercise_title,
        CASE WHEN bool_or(period = 'Q1') AND bool_or(period = 'Later') THEN 'common' WHEN bool_or(period = 'Q1') THEN 'dropped' ELSE 'new' END AS status
      FROM ps WHERE year = 2025 GROUP BY 1, 2)
SELECT athlete_id, count(*) FILTER (WHERE status IN ('common', 'dropped')) AS q1, count(*) FILTER (WHERE status IN ('common', 'new')) AS later,
    count(*) FILTER (WHERE status = 'new') AS new, count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM t GROUP BY 1
