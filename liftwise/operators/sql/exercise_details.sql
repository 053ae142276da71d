SELECT athlete_id, exercise_title,
    {'sets': count(*), 'avg_weight': avg(weight_lbs), 'max_weight': max(weight_lbs), 'avg_reps': avg(reps),
     'max_reps': CAST(max(reps) AS DOUBLE), 'total_volume': sum(volume)} AS stats,
    list({'set': set_index, 'weight': weight_lbs, 'reps': CAST(reps AS DOUBLE), 'volume': volume}
         ORDER BY set_index NULLS LAST, row_ord) AS sets
FROM ps GROUP BY 1, 2
