SELECT game_end_time, game_end_date, time_class, white_username, white_rating, black_username,
       black_rating, winner, termination, opening, moves, platform
FROM keyed WHERE game_id IS NULL
