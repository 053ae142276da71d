, v AS (SELECT athlete_id, 'weight' AS measure, weight_lbs AS value, 20 AS bins FROM ps WHERE weight_lbs > 0
        UNION ALL SELECT athlete_id, 'reps', CAST(reps AS DOUBLE), 15 FROM ps WHERE reps > 0),
b AS (SELECT athlete_id, measure, min(value) AS m, max(value) AS mx, max(bins) AS bins, (max(value) - min(value)) / max(bins) AS w
      FROM v GROUP BY 1, 2),
g AS (SELECT b.*, i AS bin, b.m + (i - 1) * b.w AS lo, b.m + i * b.w AS hi FROM b, range(1, 21) t(i) WHERE i <= b.bins),
c AS (SELECT g.athlete_id, g.measure, g.bin, count(v.value) AS n
      FROM g LEFT JOIN v ON v.athlete_id = g.athlete_id AND v.measure = g.measure
        AND ((g.w = 0 AND g.bin = 1) OR (g.w > 0 AND ((v.value >= g.lo AND v.value < g.hi) OR (g.bin = g.bins AND v.value = g.mx))))
      GROUP BY 1, 2, 3)
SELECT g.athlete_id, g.measure, CAST(g.bin AS INTEGER) AS bin, g.lo, g.hi, c.n AS count
FROM g JOIN c USING (athlete_id, measure, bin)
