, n AS (SELECT count(DISTINCT athlete_id) AS active FROM ps)
SELECT exercise_title, count(DISTINCT athlete_id) AS athletes, count(*) AS sets, sum(volume) AS volume,
    count(DISTINCT athlete_id) / max(n.active) * 100 AS athlete_share
FROM ps, n GROUP BY exercise_title
