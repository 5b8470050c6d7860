WITH last_rated AS (
  SELECT platform, time_class, strftime(game_end_date, '%Y-%m') AS month, username, rating
  FROM sides WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY platform, time_class, strftime(game_end_date, '%Y-%m'), username
                             ORDER BY game_end_time DESC, game_id DESC) = 1
),
board AS (
  SELECT *, row_number() OVER (PARTITION BY platform, time_class, month ORDER BY rating DESC, username) AS rank
  FROM last_rated QUALIFY rank <= 10
)
SELECT b.platform, b.time_class, b.month, b.rank, b.username, b.rating, p.rank AS previous_rank
FROM board b LEFT JOIN board p
  ON p.platform = b.platform AND p.time_class IS NOT DISTINCT FROM b.time_class AND p.username = b.username
 AND p.month = strftime(CAST(b.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
