, s AS (SELECT athlete_id, category, CAST(count(*) AS DOUBLE) AS sets, sum(volume) AS total_volume,
        avg(weight_lbs) AS avg_weight, avg(reps) AS avg_reps FROM ps GROUP BY 1, 2),
l AS (
    SELECT athlete_id, 'sets' AS metric, category, sets AS value FROM s
    UNION ALL SELECT athlete_id, 'total_volume', category, total_volume FROM s
    UNION ALL SELECT athlete_id, 'avg_weight', category, avg_weight FROM s
    UNION ALL SELECT athlete_id, 'avg_reps', category, avg_reps FROM s)
SELECT athlete_id, metric,
    CAST(row_number() OVER (PARTITION BY athlete_id, metric ORDER BY value DESC, category) AS INTEGER) AS rank,
    category, value
FROM l
