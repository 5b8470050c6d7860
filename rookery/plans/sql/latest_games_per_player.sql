SELECT export_user, game_id, make_timestamp(lastMoveAt * 1000) AS last_move_at, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT export_user, game_id, lastMoveAt,
         row_number() OVER (PARTITION BY export_user ORDER BY lastMoveAt DESC NULLS LAST, game_id) AS rank
  FROM (SELECT DISTINCT export_user, id AS game_id, lastMoveAt FROM lraw WHERE id IS NOT NULL)
) WHERE rank <= 50
