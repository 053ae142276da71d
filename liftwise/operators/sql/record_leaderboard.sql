, d AS (SELECT athlete_id, exercise_title, date, sum(volume) AS volume FROM ps GROUP BY 1, 2, 3),
b AS (
    SELECT athlete_id, 'max_weight' AS board, exercise_title, max(weight_lbs) AS value, 10 AS n FROM ps GROUP BY 1, 3
    UNION ALL SELECT athlete_id, 'max_reps', exercise_title, CAST(max(reps) AS DOUBLE), 10 FROM ps GROUP BY 1, 3
    UNION ALL SELECT athlete_id, 'best_day_volume', exercise_title, max(volume), 10 FROM d GROUP BY 1, 3
    UNION ALL SELECT athlete_id, 'max_1rm', exercise_title, max(estimated_1rm), 15 FROM ps
        WHERE year = 2025 AND set_type = 'normal' AND weight_lbs > 0 GROUP BY 1, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, board ORDER BY value DESC, exercise_title) AS rank FROM b)
SELECT athlete_id, board, CAST(rank AS INTEGER) AS rank, exercise_title, value FROM r WHERE rank <= n
