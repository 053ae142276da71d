, r AS (SELECT p.*, e.exported_at, e.file_name FROM ps p LEFT JOIN export_files e USING (file_id)),
w AS (SELECT athlete_id, title, start_time, arg_max(file_id, (exported_at, file_name, file_id)) AS win FROM r GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT ON (r.file_id, r.line_no) r.* FROM r JOIN w ON r.athlete_id = w.athlete_id AND r.title = w.title
        AND r.start_time = w.start_time AND r.file_id = w.win),
d AS (SELECT athlete_id, date, sum(volume) AS v FROM k GROUP BY 1, 2),
x AS (SELECT a.athlete_id, a.date, sum(b.v) FILTER (b.date > a.date - 7) AS volume_7d, sum(b.v) AS volume_28d,
      (SELECT min(date) FROM d WHERE athlete_id = a.athlete_id) AS f
      FROM d a JOIN d b ON a.athlete_id = b.athlete_id AND b.date BETWEEN a.date - 27 AND a.date GROUP BY 1, 2)
SELECT athlete_id, date, volume_7d, volume_28d,
    CASE WHEN date - f >= 27 AND volume_28d > 0 THEN volume_7d / (volume_28d / 4) END AS load_ratio FROM x
