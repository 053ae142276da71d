, d AS (SELECT DISTINCT athlete_id, date FROM ps)
SELECT athlete_id, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC) AS INTEGER) AS rank, date,
    strftime(date, '%b %d, %Y') AS label, count(*) OVER (PARTITION BY athlete_id) AS total
FROM d
