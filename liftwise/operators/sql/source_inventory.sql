, r AS (SELECT ps.athlete_id, f.file_name FROM ps LEFT JOIN export_files f ON ps.file_id = f.file_id WHERE ps.year = 2025)
SELECT athlete_id, count(DISTINCT file_name) AS files, list_sort(list(DISTINCT file_name)) AS file_names, count(*) AS sets
FROM r GROUP BY 1
