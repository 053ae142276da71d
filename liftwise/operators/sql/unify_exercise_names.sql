-- standalone
WITH n AS (SELECT exercise_title AS e, count(DISTINCT (file_id, line_no)) AS c FROM set_log WHERE exercise_title IS NOT NULL GROUP BY 1),
k AS (SELECT *, regexp_replace(lower(e), '[^\p{L}\p{M}\p{N}]', '', 'g') AS s FROM n),
g AS (SELECT *, CASE WHEN s = '' THEN ' ' || e ELSE s END AS g FROM k)
SELECT e AS exercise_title, first_value(e) OVER (PARTITION BY g ORDER BY c DESC, e) AS unified_title, c AS lines, count(*) OVER (PARTITION BY g) AS spellings FROM g
