-- standalone
    SELECT athlete_id, 'file_id' AS column, count(*) FILTER (WHERE file_id IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'line_no' AS column, count(*) FILTER (WHERE line_no IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'landed_at' AS column, count(*) FILTER (WHERE landed_at IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'title' AS column, count(*) FILTER (WHERE title IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'start_time' AS column, count(*) FILTER (WHERE start_time IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'end_time' AS column, count(*) FILTER (WHERE end_time IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'description' AS column, count(*) FILTER (WHERE description IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'exercise_title' AS column, count(*) FILTER (WHERE exercise_title IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'superset_id' AS column, count(*) FILTER (WHERE superset_id IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'exercise_notes' AS column, count(*) FILTER (WHERE exercise_notes IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'set_index' AS column, count(*) FILTER (WHERE set_index IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'set_type' AS column, count(*) FILTER (WHERE set_type IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'weight_lbs' AS column, count(*) FILTER (WHERE weight_lbs IS NULL OR isnan(weight_lbs)) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'reps' AS column, count(*) FILTER (WHERE reps IS NULL) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'distance_miles' AS column, count(*) FILTER (WHERE distance_miles IS NULL OR isnan(distance_miles)) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'duration_seconds' AS column, count(*) FILTER (WHERE duration_seconds IS NULL OR isnan(duration_seconds)) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
UNION ALL
    SELECT athlete_id, 'rpe' AS column, count(*) FILTER (WHERE rpe IS NULL OR isnan(rpe)) AS nulls, count(*) AS lines FROM set_log GROUP BY 1
