, t AS (SELECT month, count(DISTINCT athlete_id) AS active_athletes, count(DISTINCT (athlete_id, title, date)) AS sessions,
        count(*) AS sets, sum(volume) AS volume FROM ps GROUP BY 1),
f AS (SELECT athlete_id, min(month) AS month FROM ps GROUP BY 1),
n AS (SELECT month, count(*) AS new_athletes FROM f GROUP BY 1)
SELECT t.month, t.active_athletes, coalesce(n.new_athletes, 0) AS new_athletes, t.sessions, t.sets, t.volume,
    (SELECT count(*) FROM athletes a WHERE a.joined_on <= last_day(strptime(t.month || '-01', '%Y-%m-%d'))) AS registered
FROM t LEFT JOIN n USING (month)
