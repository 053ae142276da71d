, y AS (SELECT * FROM ps WHERE year = 2025),
c AS (SELECT athlete_id, period, category, sum(volume) AS v FROM y GROUP BY 1, 2, 3),
t AS (SELECT athlete_id, period, sum(volume) AS tot FROM y GROUP BY 1, 2),
s AS (SELECT c.*, CASE WHEN t.tot = 0 THEN NULL ELSE c.v / t.tot * 100 END AS share FROM c JOIN t USING (athlete_id, period)),
w AS (SELECT athlete_id, category,
        CASE WHEN count(*) FILTER (WHERE period = 'Q1') = 0 THEN 0.0 ELSE max(share) FILTER (WHERE period = 'Q1') END AS q1_pct,
        CASE WHEN count(*) FILTER (WHERE period = 'Later') = 0 THEN 0.0 ELSE max(share) FILTER (WHERE period = 'Later') END AS later_pct
      FROM s GROUP BY 1, 2)
SELECT athlete_id, category, q1_pct, later_pct, later_pct - q1_pct AS change FROM w
