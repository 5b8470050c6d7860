WITH s AS (SELECT username, game_end_time, game_id, coalesce(winner = color, false) AS won FROM sides),
r AS (SELECT *, sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (PARTITION BY username ORDER BY game_end_time, game_id
                                                         ROWS UNBOUNDED PRECEDING) AS grp FROM s),
runs AS (SELECT username, grp, count(*) AS len, max(game_end_time) AS end_t FROM r WHERE won GROUP BY ALL),
best AS (SELECT username, len, end_t, row_number() OVER (PARTITION BY username ORDER BY len DESC, end_t) AS rk FROM runs)
SELECT p.username, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak, b.end_t AS streak_end
FROM (SELECT DISTINCT username FROM sides) p LEFT JOIN best b ON b.username = p.username AND b.rk = 1
