SELECT opening_id, opening, count(*) AS games,
       count(*) FILTER (WHERE winner = 'white') AS white_wins,
       count(*) FILTER (WHERE winner = 'black') AS black_wins,
       count(*) - count(*) FILTER (WHERE winner = 'white') - count(*) FILTER (WHERE winner = 'black') AS other_results,
       (count(*) FILTER (WHERE winner = 'white')
        + 0.5 * (count(*) - count(*) FILTER (WHERE winner = 'white') - count(*) FILTER (WHERE winner = 'black'))) / count(*) AS white_score
FROM named GROUP BY opening_id, opening
