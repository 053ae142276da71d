-- standalone
    SELECT athlete_id, 'set_index' AS column, count(v) AS count, avg(v) AS mean,
        CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT athlete_id, CASE WHEN isnan(CAST(set_index AS DOUBLE)) THEN NULL ELSE CAST(set_index AS DOUBLE) END AS v FROM set_log) GROUP BY 1
UNION ALL
    SELECT athlete_id, 'weight_lbs' AS column, count(v) AS count, avg(v) AS mean,
        CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT athlete_id, CASE WHEN isnan(CAST(weight_lbs AS DOUBLE)) THEN NULL ELSE CAST(weight_lbs AS DOUBLE) END AS v FROM set_log) GROUP BY 1
UNION ALL
    SELECT athlete_id, 'reps' AS column, count(v) AS count, avg(v) AS mean,
        CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT athlete_id, CASE WHEN isnan(CAST(reps AS DOUBLE)) THEN NULL ELSE CAST(reps AS DOUBLE) END AS v FROM set_log) GROUP BY 1
UNION ALL
    SELECT athlete_id, 'distance_miles' AS column, count(v) AS count, avg(v) AS mean,
        CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT athlete_id, CASE WHEN isnan(CAST(distance_miles AS DOUBLE)) THEN NULL ELSE CAST(distance_miles AS DOUBLE) END AS v FROM set_log) GROUP BY 1
UNION ALL
    SELECT athlete_id, 'duration_seconds' AS column, count(v) AS count, avg(v) AS mean,
        CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT athlete_id, CASE WHEN isnan(CAST(duration_seconds AS DOUBLE)) THEN NULL ELSE CAST(duration_seconds AS DOUBLE) END AS v FROM set_log) GROUP BY 1
UNION ALL
    SELECT athlete_id, 'rpe' AS column, count(v) AS count, avg(v) AS mean,
        CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT athlete_id, CASE WHEN isnan(CAST(rpe AS DOUBLE)) THEN NULL ELSE CAST(rpe AS DOUBLE) END AS v FROM set_log) GROUP BY 1
