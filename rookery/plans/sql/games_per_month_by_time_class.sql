SELECT strftime(game_end_date, '%Y-%m') AS month, time_class, count(*) AS game_count FROM named GROUP BY ALL
