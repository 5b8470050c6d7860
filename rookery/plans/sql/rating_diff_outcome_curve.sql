SELECT platform, CAST(least(greatest(100 * floor((white_rating - black_rating) / 100), -800), 800) AS INTEGER) AS bucket,
       count(*) AS games,
       count(*) FILTER (WHERE winner = 'white') AS white_wins,
       count(*) FILTER (WHERE winner = 'black') AS black_wins,
       (count(*) FILTER (WHERE winner = 'white')
        + 0.5 * (count(*) - count(*) FILTER (WHERE winner = 'white') - count(*) FILTER (WHERE winner = 'black'))) / count(*) AS white_score
FROM named WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL GROUP BY ALL
