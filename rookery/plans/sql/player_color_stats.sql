SELECT username, color, count(*) FILTER (WHERE winner = color) AS wins, count(*) AS games
FROM sides GROUP BY ALL
