, r AS (SELECT athlete_id, period,
        CASE WHEN reps <= 5 THEN 'Heavy (1-5)' WHEN reps <= 12 THEN 'Moderate (6-12)' ELSE 'High (13+)' END AS rep_range
      FROM ps WHERE year = 2025 AND set_type = 'normal'),
p AS (SELECT athlete_id, period, count(*) AS n FROM r GROUP BY 1, 2),
k AS (SELECT p.*, x.rep_range FROM p, (VALUES ('Heavy (1-5)'), ('Moderate (6-12)'), ('High (13+)')) x(rep_range)),
c AS (SELECT athlete_id, period, rep_range, count(*) AS sets FROM r GROUP BY 1, 2, 3)
SELECT k.athlete_id, k.period, k.rep_range, coalesce(c.sets, 0) AS sets, coalesce(c.sets, 0) / k.n * 100 AS percentage
FROM k LEFT JOIN c USING (athlete_id, period, rep_range)
