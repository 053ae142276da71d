, n AS (SELECT DISTINCT athlete_id, title, date, exercise_title AS e FROM ps),
s AS (SELECT e, count(*) AS c FROM n GROUP BY 1),
t AS (SELECT count(*) AS c FROM (SELECT DISTINCT athlete_id, title, date FROM n)),
p AS (SELECT a.e AS exercise_a, b.e AS exercise_b, count(*) AS sessions_both, count(DISTINCT a.athlete_id) AS athletes
      FROM n a JOIN n b ON a.athlete_id = b.athlete_id AND a.title = b.title AND a.date = b.date AND a.e < b.e GROUP BY 1, 2)
SELECT p.exercise_a, p.exercise_b, x.c AS sessions_a, y.c AS sessions_b, p.sessions_both, p.athletes,
    p.sessions_both::DOUBLE * t.c / (x.c::DOUBLE * y.c) AS times_expected
FROM p JOIN s x ON x.e = p.exercise_a JOIN s y ON y.e = p.exercise_b, t
