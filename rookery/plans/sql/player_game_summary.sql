SELECT username, count(*) AS games,
       count(*) FILTER (WHERE winner = color) AS wins,
       count(*) FILTER (WHERE winner IN ('white', 'black') AND winner <> color) AS losses,
       count(*) - count(*) FILTER (WHERE winner = color) - count(*) FILTER (WHERE winner IN ('white', 'black') AND winner <> color) AS other_results,
       min(game_end_time) AS first_game_end, max(game_end_time) AS last_game_end,
       avg(rating) AS mean_rating
FROM sides GROUP BY username
