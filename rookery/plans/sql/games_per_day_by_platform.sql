SELECT CAST(game_end_date AS DATE) AS game_date, platform, count(*) AS game_count FROM named GROUP BY ALL
