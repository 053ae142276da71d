, c AS (SELECT athlete_id, category, sum(volume) AS volume FROM ps WHERE year = 2025 GROUP BY 1, 2),
t AS (SELECT athlete_id, sum(volume) AS tot FROM ps WHERE year = 2025 GROUP BY 1),
s AS (SELECT c.*, CASE WHEN t.tot = 0 THEN NULL ELSE c.volume / t.tot * 100 END AS percentage FROM c JOIN t USING (athlete_id))
SELECT athlete_id, category, volume, percentage FROM s
WHERE category IN ('Chest', 'Back', 'Legs', 'Shoulders') AND percentage < 15
