, r AS (SELECT p.*, e.exported_at, e.file_name FROM ps p LEFT JOIN export_files e USING (file_id)),
w AS (SELECT athlete_id, title, start_time, arg_max(file_id, (exported_at, file_name, file_id)) AS win FROM r GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT ON (r.file_id, r.line_no) r.* FROM r JOIN w ON r.athlete_id = w.athlete_id AND r.title = w.title
        AND r.start_time = w.start_time AND r.file_id = w.win),
q AS (SELECT *, abs(weight_lbs) AS size FROM k WHERE weight_lbs <> 0),
m AS (SELECT athlete_id, exercise_title, count(*) AS n, median(size) AS typical_weight FROM q GROUP BY 1, 2),
c AS (SELECT q.*, typical_weight, n >= 5 AND size > typical_weight * sqrt(10.0::DOUBLE) AS typo FROM q JOIN m USING (athlete_id, exercise_title)),
z AS (SELECT athlete_id, exercise_title, max(weight_lbs) AS record_before, max(CASE WHEN typo THEN weight_lbs / 10 ELSE weight_lbs END) AS record_after FROM c GROUP BY 1, 2)
SELECT file_id, line_no, athlete_id, exercise_title, weight_lbs, typical_weight, weight_lbs / 10 AS corrected_weight, record_before, record_after
FROM c JOIN z USING (athlete_id, exercise_title) WHERE typo
