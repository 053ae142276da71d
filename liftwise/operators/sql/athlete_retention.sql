, a AS (SELECT DISTINCT athlete_id, date_trunc('month', date)::DATE AS m FROM ps),
c AS (SELECT athlete_id, min(m) AS c FROM a GROUP BY 1),
z AS (SELECT c, count(*) AS n FROM c GROUP BY 1),
g AS (SELECT z.c, z.n, x.m::DATE AS m FROM z, (SELECT unnest(generate_series((SELECT min(m) FROM a), (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS m) x WHERE x.m >= z.c)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, strftime(g.m, '%Y-%m') AS month, CAST(datediff('month', g.c, g.m) AS INTEGER) AS months_since,
    g.n AS cohort_athletes, count(a.athlete_id) AS active_athletes, count(a.athlete_id) / g.n * 100 AS retention
FROM g LEFT JOIN c ON c.c = g.c LEFT JOIN a ON a.athlete_id = c.athlete_id AND a.m = g.m GROUP BY g.c, g.m, g.n
