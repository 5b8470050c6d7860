WITH live AS (
  SELECT *, CASE WHEN game_end_time <= lag(game_end_time) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM sides WHERE time_class IS NULL OR time_class NOT IN ('daily', 'correspondence')
  WINDOW w AS (PARTITION BY username, platform ORDER BY game_end_time, game_id)
),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY username, platform ORDER BY game_end_time, game_id) AS run FROM live
)
SELECT username, platform, min(game_end_time) AS session_start, max(game_end_time) AS session_end, count(*) AS games,
       count(*) FILTER (winner = color) AS wins,
       count(*) FILTER (winner IN ('white', 'black') AND winner <> color) AS losses,
       last(rating ORDER BY game_end_time, game_id) - first(rating ORDER BY game_end_time, game_id) AS rating_change
FROM numbered GROUP BY username, platform, run
