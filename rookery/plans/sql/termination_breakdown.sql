SELECT platform, termination, count(*) AS game_count FROM named GROUP BY ALL
