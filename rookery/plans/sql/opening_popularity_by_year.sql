SELECT year, CAST(rank AS INTEGER) AS rank, opening_id, opening, game_count FROM (
  SELECT year, opening_id, opening, game_count,
         row_number() OVER (PARTITION BY year ORDER BY game_count DESC, opening ASC, opening_id ASC) AS rank
  FROM (SELECT year, opening_id, opening, count(*) AS game_count FROM named WHERE opening_id IS NOT NULL GROUP BY ALL)
) WHERE rank <= 5
