SELECT username, strftime(game_end_date, '%Y-%m') AS month, count(*) AS games, count(DISTINCT opponent) AS opponents
FROM sides GROUP BY ALL
