SELECT athlete_id, date, count(*) AS sets FROM ps GROUP BY 1, 2
