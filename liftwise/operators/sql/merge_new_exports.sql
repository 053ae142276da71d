, r AS (SELECT f.*, e.exported_at, e.file_name FROM filled f LEFT JOIN export_files e USING (file_id)),
w AS (SELECT athlete_id, title, start_time, arg_max(file_id, (exported_at, file_name, file_id)) AS win FROM r GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT ON (r.file_id, r.line_no) r.* FROM r JOIN w ON r.athlete_id = w.athlete_id AND r.title = w.title
        AND r.start_time = w.start_time AND r.file_id = w.win)
SELECT athlete_id, file_id, line_no, row_number() OVER (PARTITION BY athlete_id ORDER BY file_id, line_no) AS row_ord,
    title, start_time, end_time, exercise_title, exercise_notes, set_index, set_type, weight_lbs, reps,
    CAST(start_time AS DATE) AS date, strftime(start_time, '%Y-%m') AS month, CAST(year(start_time) AS INTEGER) AS year,
    'Q' || CAST(quarter(start_time) AS VARCHAR) AS quarter, CASE WHEN month(start_time) <= 3 THEN 'Q1' ELSE 'Later' END AS period,
    weight_lbs * reps AS volume, CAST(epoch(end_time) - epoch(start_time) AS DOUBLE) / 60.0 AS workout_duration, category,
    CASE WHEN weight_lbs = 0 OR reps = 0 THEN 0.0 WHEN reps = 1 THEN weight_lbs
         WHEN reps > 10 THEN weight_lbs * (1.0::DOUBLE + CAST(reps AS DOUBLE) / 30.0::DOUBLE)
         ELSE weight_lbs / (1.0278::DOUBLE - 0.0278::DOUBLE * CAST(reps AS DOUBLE)) END AS estimated_1rm
FROM k
