, d AS (SELECT DISTINCT ON (file_id, line_no) * FROM ps),
h AS (SELECT DISTINCT athlete_id, title, start_time, file_id, exported_at, file_name FROM d LEFT JOIN export_files USING (file_id, athlete_id)),
p AS (SELECT *, lead(file_id) OVER (PARTITION BY athlete_id, title, start_time ORDER BY exported_at, file_name, file_id) AS nxt FROM h),
n AS (SELECT *, row_number() OVER (PARTITION BY file_id, athlete_id, title, start_time, exercise_title ORDER BY line_no) AS set_no FROM d),
o AS (SELECT n.*, p.nxt FROM n JOIN p USING (athlete_id, title, start_time, file_id) WHERE nxt IS NOT NULL),
w AS (SELECT n.*, p.file_id AS prev FROM n JOIN p ON p.athlete_id = n.athlete_id AND p.title = n.title AND p.start_time = n.start_time AND p.nxt = n.file_id)
SELECT coalesce(o.athlete_id, w.athlete_id) AS athlete_id, coalesce(o.title, w.title) AS title, coalesce(o.start_time, w.start_time) AS start_time,
    coalesce(o.exercise_title, w.exercise_title) AS exercise_title, coalesce(o.set_no, w.set_no) AS set_no,
    CASE WHEN o.file_id IS NULL THEN 'added' WHEN w.file_id IS NULL THEN 'removed' ELSE 'edited' END AS change,
    coalesce(o.file_id, w.prev) AS old_file_id, coalesce(w.file_id, o.nxt) AS new_file_id,
    o.weight_lbs AS old_weight, w.weight_lbs AS new_weight, o.reps AS old_reps, w.reps AS new_reps
FROM o FULL JOIN w ON o.athlete_id = w.athlete_id AND o.title = w.title AND o.start_time = w.start_time AND o.exercise_title = w.exercise_title
    AND o.set_no = w.set_no AND o.file_id = w.prev AND o.nxt = w.file_id
WHERE o.file_id IS NULL OR w.file_id IS NULL OR o.weight_lbs <> w.weight_lbs OR o.reps <> w.reps
