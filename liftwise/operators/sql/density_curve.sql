, v AS (SELECT athlete_id, 'weight' AS measure, weight_lbs AS value FROM ps WHERE weight_lbs > 0
        UNION ALL SELECT athlete_id, 'reps', CAST(reps AS DOUBLE) FROM ps WHERE reps > 0),
s AS (SELECT athlete_id, measure, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi FROM v GROUP BY 1, 2
      HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT s.*, k AS point, s.lo + k * (s.hi - s.lo) / 199.0 AS x, s.sd * pow(CAST(s.n AS DOUBLE), -0.2) AS h FROM s, range(0, 200) t(k))
SELECT g.athlete_id, g.measure, CAST(g.point AS INTEGER) AS point, g.x,
    sum(exp(-pow((g.x - v.value) / g.h, 2) / 2) / sqrt(2 * pi())) / (max(g.n) * max(g.h)) AS density
FROM g JOIN v ON v.athlete_id = g.athlete_id AND v.measure = g.measure
GROUP BY g.athlete_id, g.measure, g.point, g.x
