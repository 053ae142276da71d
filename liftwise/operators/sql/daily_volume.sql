SELECT athlete_id, date, sum(volume) AS volume FROM ps GROUP BY 1, 2
