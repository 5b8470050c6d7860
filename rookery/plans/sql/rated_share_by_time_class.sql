SELECT time_class, count(*) AS games,
       count(*) FILTER (WHERE rated) AS rated_games,
       count(*) FILTER (WHERE NOT rated) AS casual_games,
       count(*) FILTER (WHERE rated IS NULL) AS unknown_games
FROM (SELECT DISTINCT url, time_class, rated FROM craw WHERE url IS NOT NULL)
GROUP BY time_class
