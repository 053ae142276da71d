-- standalone
WITH t AS (SELECT DISTINCT exercise_title FROM set_log WHERE exercise_title IS NOT NULL),
s AS (SELECT exercise_title,
        regexp_replace(regexp_replace(regexp_replace(replace(lower(exercise_title), ' (', '_'), '[()]', '', 'g'),
            '[ /\-]', '_', 'g'), '[,''"]', '', 'g') AS slug FROM t)
SELECT exercise_title, slug, count(*) OVER (PARTITION BY slug) AS titles_sharing_slug FROM s
