WITH g AS (SELECT DISTINCT export_user, fetched_at, id, lastMoveAt FROM lraw WHERE id IS NOT NULL),
d AS (SELECT export_user, fetched_at, count(*) AS games, max(lastMoveAt) AS dl_max FROM g GROUP BY ALL),
dm AS (SELECT *, max(dl_max) OVER (PARTITION BY export_user ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM d),
first AS (SELECT export_user, id, min(fetched_at) AS first_fetch FROM g GROUP BY ALL)
SELECT dm.export_user, dm.fetched_at, dm.games,
       count(n.id) AS new_games,
       count(n.id) FILTER (WHERE n.lastMoveAt < dm.seen_max) AS late_games
FROM dm LEFT JOIN (SELECT g.* FROM g JOIN first f ON f.export_user = g.export_user AND f.id = g.id AND f.first_fetch = g.fetched_at) n
  ON n.export_user = dm.export_user AND n.fetched_at = dm.fetched_at
GROUP BY dm.export_user, dm.fetched_at, dm.games
