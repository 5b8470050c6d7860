SELECT username, count(*) FILTER (WHERE platform = 'lichess') AS lichess_games,
       count(*) FILTER (WHERE platform = 'chessdotcom') AS chessdotcom_games
FROM sides GROUP BY username
HAVING count(*) FILTER (WHERE platform = 'lichess') > 0 AND count(*) FILTER (WHERE platform = 'chessdotcom') > 0
