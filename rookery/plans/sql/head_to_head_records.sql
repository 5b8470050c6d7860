SELECT least(white_username, black_username) AS player_a, greatest(white_username, black_username) AS player_b,
       count(*) AS games,
       count(*) FILTER (WHERE (winner = 'white' AND white_username <= black_username)
                           OR (winner = 'black' AND black_username < white_username)) AS a_wins,
       count(*) FILTER (WHERE (winner = 'white' AND white_username > black_username)
                           OR (winner = 'black' AND black_username >= white_username)) AS b_wins,
       count(*) - count(*) FILTER (WHERE winner IN ('white', 'black')) AS other_results
FROM named GROUP BY ALL HAVING count(*) >= 3
