SELECT platform, CAST(hour(game_end_time) AS INTEGER) AS hour, count(*) AS game_count FROM named GROUP BY ALL
