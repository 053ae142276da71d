, g AS (SELECT athlete_id, sum(volume) FILTER (WHERE quarter = 'Q3') AS q3_volume, sum(volume) FILTER (WHERE quarter = 'Q4') AS q4_volume,
        count(DISTINCT title) FILTER (WHERE quarter = 'Q4') AS q4_workouts
      FROM ps WHERE year = 2025 AND quarter IN ('Q3', 'Q4') GROUP BY 1
      HAVING count(*) FILTER (WHERE quarter = 'Q3') > 0 AND count(*) FILTER (WHERE quarter = 'Q4') > 0),
c AS (SELECT *, CASE WHEN q3_volume > 0 THEN (q4_volume - q3_volume) / q3_volume * 100 ELSE 0.0 END AS change_pct FROM g)
SELECT athlete_id, q3_volume, q4_volume, change_pct,
    CASE WHEN change_pct < -20 THEN 'significant_decline' WHEN change_pct < 0 THEN 'declined' ELSE 'increased' END AS verdict, q4_workouts
FROM c
