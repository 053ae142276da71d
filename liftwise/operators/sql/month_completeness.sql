, l AS (SELECT *, date_trunc('month', st)::DATE AS m, date_trunc('month', landed_at)::DATE AS lm FROM valid),
s AS (SELECT athlete_id, title, st, m, min(lm) AS lm FROM l GROUP BY 1, 2, 3, 4),
t AS (SELECT m, count(*) AS n FROM s GROUP BY 1),
g AS (SELECT t.m, t.n, unnest(generate_series(t.m, greatest(t.m, (SELECT max(lm) FROM l)), INTERVAL 1 MONTH))::DATE AS a FROM t)
SELECT strftime(g.m, '%Y-%m') AS month, strftime(g.a, '%Y-%m') AS as_of_month, CAST(datediff('month', g.m, g.a) AS INTEGER) AS months_later,
    count(*) FILTER (s.lm <= g.a) AS known_sessions, g.n AS all_sessions, count(*) FILTER (s.lm <= g.a) / g.n * 100 AS known_percent
FROM g JOIN s ON s.m = g.m GROUP BY g.m, g.a, g.n
