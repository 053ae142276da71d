-- standalone
WITH RECURSIVE m AS (
    SELECT DISTINCT athlete_id, title, start_time, file_id FROM set_log
    WHERE start_time IS NOT NULL AND start_time <> '' AND title IS NOT NULL),
e AS (SELECT DISTINCT a.file_id AS src, b.file_id AS dst FROM m a JOIN m b
      ON a.athlete_id = b.athlete_id AND a.title = b.title AND a.start_time = b.start_time),
reach(node, other) AS (
    SELECT file_id, file_id FROM export_files
    UNION
    SELECT r.node, e.dst FROM reach r JOIN e ON e.src = r.other),
lab AS (SELECT node, min(other) AS group_id FROM reach GROUP BY 1),
sz AS (SELECT group_id, count(*) AS group_files FROM lab GROUP BY 1)
SELECT f.file_id, f.athlete_id, lab.group_id, sz.group_files FROM export_files f JOIN lab ON lab.node = f.file_id JOIN sz USING (group_id)
