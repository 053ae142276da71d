, r AS (SELECT p.*, e.exported_at, e.file_name FROM ps p LEFT JOIN export_files e USING (file_id)),
w AS (SELECT athlete_id, title, start_time, arg_max(file_id, (exported_at, file_name, file_id)) AS win FROM r GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT ON (r.file_id, r.line_no) r.* FROM r JOIN w ON r.athlete_id = w.athlete_id AND r.title = w.title
        AND r.start_time = w.start_time AND r.file_id = w.win),
f AS (SELECT unnest(['Bench Press', 'Deadlift', 'Squat', 'Overhead Press', 'Pull Up', 'Hip Thrust', 'Romanian Deadlift']) AS lift),
g AS (SELECT k.*, f.lift, date_trunc('week', date)::DATE AS week_start FROM k JOIN f ON contains(lower(exercise_title), lower(f.lift))
      WHERE set_type = 'normal' AND weight_lbs > 0),
v AS (SELECT athlete_id, lift, week_start, count(*) AS sets, count(*) FILTER (rpe > 0) AS rated_sets, sum(volume) AS volume,
      avg(rpe) FILTER (rpe > 0) AS mean_rpe FROM g GROUP BY 1, 2, 3)
SELECT a.*, b.volume AS previous_volume, b.mean_rpe AS previous_rpe
FROM v a ASOF LEFT JOIN (SELECT * FROM v WHERE mean_rpe IS NOT NULL) b
    ON a.athlete_id = b.athlete_id AND a.lift = b.lift AND a.week_start > b.week_start
