SELECT w.platform, w.username,
       coalesce(CASE WHEN w.platform = 'lichess' THEN l.games ELSE c.games END, 0) AS games,
       CASE WHEN w.platform = 'lichess' THEN l.last_end ELSE c.last_end END AS last_game_end
FROM (SELECT DISTINCT platform, trim(username) AS username FROM watch_list WHERE active) w
LEFT JOIN (SELECT export_user, count(DISTINCT id) AS games, make_timestamp(max(lastMoveAt) * 1000) AS last_end
           FROM lraw WHERE id IS NOT NULL GROUP BY export_user) l
       ON w.platform = 'lichess' AND l.export_user = w.username
LEFT JOIN (SELECT player, count(DISTINCT url) AS games, make_timestamp(max(end_time) * 1000000) AS last_end
           FROM craw WHERE url IS NOT NULL GROUP BY player) c
       ON w.platform = 'chessdotcom' AND c.player = lower(w.username)
