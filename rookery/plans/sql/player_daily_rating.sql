SELECT username, platform, game_date, games, rating FROM (
  SELECT username, platform, CAST(game_end_date AS DATE) AS game_date, rating,
         count(*) OVER (PARTITION BY username, platform, CAST(game_end_date AS DATE)) AS games,
         row_number() OVER (PARTITION BY username, platform, CAST(game_end_date AS DATE)
                            ORDER BY game_end_time DESC, game_id DESC) AS rk
  FROM sides
) WHERE rk = 1
