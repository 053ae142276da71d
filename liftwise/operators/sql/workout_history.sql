, p AS (SELECT athlete_id, exercise_title, max(weight_lbs) FILTER (WHERE set_type = 'normal') AS pr FROM ps GROUP BY 1, 2),
f AS (SELECT ps.*, coalesce(ps.set_type = 'normal' AND p.pr > 0 AND ps.weight_lbs = p.pr, false) AS is_pr
      FROM ps JOIN p USING (athlete_id, exercise_title)),
e AS (SELECT athlete_id, date, title, exercise_title, min(row_ord) AS seen, count(*) AS sets, CAST(sum(reps) AS BIGINT) AS total_reps,
        round_even(avg(weight_lbs), 1) AS avg_weight, sum(volume) AS v,
        list({'reps': reps, 'weight': weight_lbs, 'notes': exercise_notes, 'is_pr': is_pr, 'set_type': set_type} ORDER BY row_ord) AS set_details
      FROM f GROUP BY 1, 2, 3, 4),
w AS (SELECT athlete_id, date, title, min(seen) AS seen, count(*) AS exercise_count, sum(v) AS volume,
        list({'name': exercise_title, 'sets': sets, 'total_reps': total_reps, 'avg_weight': avg_weight, 'set_details': set_details} ORDER BY seen) AS exercises
      FROM e GROUP BY 1, 2, 3)
SELECT athlete_id, strftime(date, '%Y-%m-%d') AS date,
    list({'name': title, 'exercise_count': exercise_count, 'volume': volume, 'exercises': exercises} ORDER BY seen) AS workouts
FROM w GROUP BY athlete_id, date
