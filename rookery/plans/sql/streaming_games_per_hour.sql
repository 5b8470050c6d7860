SELECT make_timestamp((lastMoveAt // 3600000) * 3600000000) AS window_start, count(DISTINCT id) AS game_count
FROM lraw WHERE id IS NOT NULL GROUP BY 1
