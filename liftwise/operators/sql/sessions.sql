SELECT athlete_id, title, date, min(start_time) AS start_time, max(end_time) AS end_time,
    (epoch(max(end_time)) - epoch(min(start_time))) / 60.0 AS minutes
FROM ps GROUP BY 1, 2, 3
