, q AS (SELECT athlete_id, quarter, sum(volume) AS volume FROM ps WHERE year = 2025 GROUP BY 1, 2),
l AS (SELECT *, lag(volume) OVER (PARTITION BY athlete_id ORDER BY quarter) AS prev FROM q)
SELECT athlete_id, quarter, volume, CASE WHEN prev = 0 THEN NULL ELSE (volume - prev) / prev * 100 END AS change_pct FROM l
