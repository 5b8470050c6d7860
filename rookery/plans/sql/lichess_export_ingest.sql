SELECT export_user, fetched_at, line_no, id, rated, variant, speed, createdAt, lastMoveAt, status, winner,
       players_white_user_name, players_white_user_id, players_white_rating, players_white_ratingDiff,
       players_white_aiLevel, players_black_user_name, players_black_user_id, players_black_rating,
       players_black_ratingDiff, players_black_aiLevel, opening_eco, opening_name, opening_ply, moves,
       clock_initial, clock_increment, clock_totalTime
FROM lraw
