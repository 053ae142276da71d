-- standalone
SELECT * FROM (
    SELECT athlete_id, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY file_id, line_no) AS INTEGER) AS position,
        file_id, line_no, title, start_time, end_time, exercise_title, set_index, set_type, weight_lbs, reps
    FROM set_log) WHERE position <= 5
