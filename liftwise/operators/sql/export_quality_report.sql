-- standalone
WITH p AS (
    SELECT *, try_strptime(start_time, '%d %b %Y, %H:%M') AS st, try_strptime(end_time, '%d %b %Y, %H:%M') AS et FROM set_log),
q AS (SELECT *, (st IS NOT NULL AND et IS NOT NULL AND title IS NOT NULL AND exercise_title IS NOT NULL) AS ok FROM p),
g AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS invalid_lines, count(DISTINCT line_no) AS dl,
        count(DISTINCT (title, start_time)) FILTER (WHERE ok) AS sessions, min(st) FILTER (WHERE ok) AS first_start,
        max(st) FILTER (WHERE ok) AS last_start FROM q GROUP BY 1)
SELECT f.file_id, f.athlete_id, f.file_name, coalesce(g.lines, 0) AS lines, coalesce(g.invalid_lines, 0) AS invalid_lines,
    coalesce(g.lines, 0) - coalesce(g.dl, 0) AS repeated_lines, coalesce(g.sessions, 0) AS sessions, g.first_start, g.last_start,
    CASE WHEN coalesce(g.lines, 0) = 0 THEN 'empty' WHEN g.invalid_lines = g.lines THEN 'invalid'
         WHEN g.invalid_lines > 0 OR g.lines - g.dl > 0 THEN 'has_errors' ELSE 'ok' END AS status
FROM export_files f LEFT JOIN g USING (file_id)
