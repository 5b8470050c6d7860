SELECT game_id, platform,
       CASE WHEN winner = 'white' THEN white_username ELSE black_username END AS winner_name,
       CASE WHEN winner = 'white' THEN black_username ELSE white_username END AS loser_name,
       CASE WHEN winner = 'white' THEN white_rating ELSE black_rating END AS winner_rating,
       CASE WHEN winner = 'white' THEN black_rating ELSE white_rating END AS loser_rating,
       CASE WHEN winner = 'white' THEN black_rating - white_rating ELSE white_rating - black_rating END AS gap
FROM named
WHERE winner IN ('white', 'black') AND white_rating IS NOT NULL AND black_rating IS NOT NULL
  AND (CASE WHEN winner = 'white' THEN black_rating - white_rating ELSE white_rating - black_rating END) >= 300
