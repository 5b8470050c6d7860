SELECT username,
       count(*) FILTER (WHERE color = 'white' AND winner = 'white') AS white_wins,
       count(*) FILTER (WHERE color = 'white') AS white_games,
       count(*) FILTER (WHERE color = 'black' AND winner = 'black') AS black_wins,
       count(*) FILTER (WHERE color = 'black') AS black_games
FROM sides
GROUP BY username
HAVING count(*) FILTER (WHERE color = 'white') > 0 AND count(*) FILTER (WHERE color = 'black') > 0
ORDER BY white_wins DESC, username ASC
