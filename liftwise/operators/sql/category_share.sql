, c AS (SELECT athlete_id, category, sum(volume) AS volume FROM ps GROUP BY 1, 2),
t AS (SELECT athlete_id, sum(volume) AS total FROM ps GROUP BY 1)
SELECT c.athlete_id, c.category, c.volume,
    CASE WHEN t.total = 0 THEN NULL ELSE c.volume / t.total * 100 END AS percentage
FROM c JOIN t USING (athlete_id)
