-- Prepared set table in DuckDB SQL: valid lines, filled measures and derived columns.
WITH parsed AS (
    SELECT *,
        try_strptime(start_time, '%d %b %Y, %H:%M') AS st,
        try_strptime(end_time, '%d %b %Y, %H:%M') AS et
    FROM set_log
),
valid AS (
    SELECT * FROM parsed
    WHERE st IS NOT NULL AND et IS NOT NULL AND title IS NOT NULL AND exercise_title IS NOT NULL
),
title_category AS (
    SELECT t.exercise_title, arg_min(r.category, r.rule_id) AS category, min(r.rule_id) AS rule_id
    FROM (SELECT DISTINCT exercise_title FROM set_log WHERE exercise_title IS NOT NULL) t
    JOIN category_rules r ON contains(lower(t.exercise_title), r.keyword)
    GROUP BY t.exercise_title
),
filled AS (
    SELECT v.athlete_id, v.file_id, v.line_no, v.title, v.st AS start_time, v.et AS end_time,
        v.exercise_title, coalesce(v.exercise_notes, '') AS exercise_notes, v.set_index, v.set_type,
        coalesce(CASE WHEN isnan(v.weight_lbs) THEN NULL ELSE v.weight_lbs END, 0.0) AS weight_lbs,
        coalesce(v.reps, 0) AS reps,
        coalesce(CASE WHEN isnan(v.distance_miles) THEN NULL ELSE v.distance_miles END, 0.0) AS distance_miles,
        coalesce(CASE WHEN isnan(v.duration_seconds) THEN NULL ELSE v.duration_seconds END, 0.0) AS duration_seconds,
        coalesce(CASE WHEN isnan(v.rpe) THEN NULL ELSE v.rpe END, 0.0) AS rpe,
        coalesce(c.category, 'Other') AS category
    FROM valid v LEFT JOIN title_category c ON v.exercise_title = c.exercise_title
),
ps AS (
    SELECT athlete_id, file_id, line_no,
        row_number() OVER (PARTITION BY athlete_id ORDER BY file_id, line_no) AS row_ord,
        title, start_time, end_time, exercise_title, exercise_notes, set_index, set_type,
        weight_lbs, reps, distance_miles, duration_seconds, rpe,
        CAST(start_time AS DATE) AS date,
        strftime(start_time, '%Y-%m') AS month,
        CAST(year(start_time) AS INTEGER) AS year,
        'Q' || CAST(quarter(start_time) AS VARCHAR) AS quarter,
        CASE WHEN month(start_time) <= 3 THEN 'Q1' ELSE 'Later' END AS period,
        weight_lbs * reps AS volume,
        CAST(epoch(end_time) - epoch(start_time) AS DOUBLE) / 60.0 AS workout_duration,
        category,
        CASE WHEN weight_lbs = 0 OR reps = 0 THEN 0.0
             WHEN reps = 1 THEN weight_lbs
             WHEN reps > 10 THEN weight_lbs * (1.0::DOUBLE + CAST(reps AS DOUBLE) / 30.0::DOUBLE)
             ELSE weight_lbs / (1.0278::DOUBLE - 0.0278::DOUBLE * CAST(reps AS DOUBLE)) END AS estimated_1rm
    FROM filled
)
