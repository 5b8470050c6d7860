SELECT year, time_class, platform, count(*) AS game_count FROM named GROUP BY ALL
