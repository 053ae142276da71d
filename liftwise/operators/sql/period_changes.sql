, y AS (SELECT * FROM ps WHERE year = 2025),
both_p AS (SELECT athlete_id FROM y GROUP BY 1 HAVING count(DISTINCT period) = 2),
bt AS (SELECT athlete_id, period, sum(volume) AS volume, sum(volume) / count(DISTINCT title) AS avpw, CAST(count(set_index) AS DOUBLE) AS sets,
        count(DISTINCT title) AS workouts, (max(date) - min(date)) / 7.0 AS weeks FROM y GROUP BY 1, 2),
it AS (SELECT athlete_id, period, avg(weight_lbs) AS avg_weight FROM y WHERE set_type = 'normal' GROUP BY 1, 2),
sl AS (SELECT athlete_id, period, avg(len) AS minutes FROM (
        SELECT athlete_id, title, date, period, arg_min(workout_duration, row_ord) AS len FROM y GROUP BY 1, 2, 3, 4) GROUP BY 1, 2),
pm AS (SELECT bt.*, CASE WHEN weeks > 0 THEN workouts / weeks ELSE 0.0 END AS wpw, coalesce(it.avg_weight, 0.0) AS aw, sl.minutes
       FROM bt LEFT JOIN it USING (athlete_id, period) LEFT JOIN sl USING (athlete_id, period)
       WHERE athlete_id IN (SELECT athlete_id FROM both_p)),
l AS (
    SELECT athlete_id, 'volume' AS metric, max(volume) FILTER (WHERE period = 'Q1') AS q1, max(volume) FILTER (WHERE period = 'Later') AS later, true AS z FROM pm GROUP BY 1
    UNION ALL SELECT athlete_id, 'avg_volume_per_workout', max(avpw) FILTER (WHERE period = 'Q1'), max(avpw) FILTER (WHERE period = 'Later'), false FROM pm GROUP BY 1
    UNION ALL SELECT athlete_id, 'sets', max(sets) FILTER (WHERE period = 'Q1'), max(sets) FILTER (WHERE period = 'Later'), false FROM pm GROUP BY 1
    UNION ALL SELECT athlete_id, 'workouts_per_week', max(wpw) FILTER (WHERE period = 'Q1'), max(wpw) FILTER (WHERE period = 'Later'), true FROM pm GROUP BY 1
    UNION ALL SELECT athlete_id, 'avg_weight', max(aw) FILTER (WHERE period = 'Q1'), max(aw) FILTER (WHERE period = 'Later'), false FROM pm GROUP BY 1
    UNION ALL SELECT athlete_id, 'session_minutes', max(minutes) FILTER (WHERE period = 'Q1'), max(minutes) FILTER (WHERE period = 'Later'), true FROM pm GROUP BY 1),
c AS (SELECT athlete_id, metric, q1, later, CASE WHEN q1 > 0 THEN (later - q1) / q1 * 100 WHEN z THEN 0.0 END AS change_pct FROM l)
SELECT *, CASE WHEN change_pct IS NULL THEN NULL WHEN change_pct > 0 THEN 'increased' ELSE 'decreased' END AS direction FROM c
