, w AS (SELECT DISTINCT athlete_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ps),
r AS (SELECT *, (week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY athlete_id ORDER BY week) AS run FROM w),
g AS (SELECT athlete_id, run, min(week) AS streak_start, max(week) AS streak_end, count(*) AS weeks FROM r GROUP BY 1, 2)
SELECT athlete_id, streak_start, streak_end, weeks, weeks = max(weeks) OVER (PARTITION BY athlete_id) AS is_longest FROM g
