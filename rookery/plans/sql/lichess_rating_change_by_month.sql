SELECT username, month, count(*) AS games, count(diff) AS rated_games, coalesce(sum(diff), 0) AS rating_change
FROM (
  SELECT DISTINCT id, strftime(make_timestamp((lastMoveAt // 1000) * 1000000), '%Y-%m') AS month, 'white' AS color,
         players_white_user_name AS username, players_white_ratingDiff AS diff FROM lraw WHERE id IS NOT NULL
  UNION
  SELECT DISTINCT id, strftime(make_timestamp((lastMoveAt // 1000) * 1000000), '%Y-%m'), 'black',
         players_black_user_name, players_black_ratingDiff FROM lraw WHERE id IS NOT NULL
) WHERE username IS NOT NULL GROUP BY ALL
