, t AS (SELECT DISTINCT exercise_title FROM set_log WHERE exercise_title IS NOT NULL)
SELECT t.exercise_title, coalesce(c.category, 'Other') AS category, c.rule_id
FROM t LEFT JOIN title_category c USING (exercise_title)
